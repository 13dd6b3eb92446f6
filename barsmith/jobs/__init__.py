"""Idempotent batch jobs that apply operators and write the results. Each keeps its tables under one folder."""
