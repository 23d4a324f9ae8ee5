"""Persistent, incrementally updated tables: the register, the ledger and their derived tables."""
