"""Duplicate detection for documents and passages."""
