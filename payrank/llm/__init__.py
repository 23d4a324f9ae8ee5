"""Operators that turn a text corpus into training data for language models.

Documents are rows with a bigint `doc_id` and a `text`. Null text is always treated as empty. Text
offsets are zero-based code point indices with an exclusive end.
"""
