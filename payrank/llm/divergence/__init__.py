"""Measure vocabulary divergence between sources in the same language."""
