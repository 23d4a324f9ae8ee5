"""Distributed primitives for customer feature vectors: sums, sketches and neighbour searches."""
