"""MinHash near-duplicate detection, with every match verified on the full shingle sets."""
