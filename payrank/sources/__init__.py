"""Readers and writers for Parquet tables, xlsx workbooks and JSON exports."""
