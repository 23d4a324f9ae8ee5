"""Exact Jaccard similarity join of documents on their word shingles."""
