"""Cluster validity metrics to evaluate and compare segmentations, computed over all customers."""
