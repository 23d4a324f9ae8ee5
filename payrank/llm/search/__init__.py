"""Exact BM25 search in a sharded inverted index."""
