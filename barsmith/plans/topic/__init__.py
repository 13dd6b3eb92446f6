"""Batch queries over the captured price topic and its exports."""
