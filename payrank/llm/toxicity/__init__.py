"""Toxicity scoring based on passages with a statistically significant density of toxic words."""
