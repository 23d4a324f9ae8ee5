"""Detect benchmark contamination in training data using FM-indexes."""
