"""Main text extraction from web pages using composite text density."""
