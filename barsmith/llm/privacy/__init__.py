"""Pseudonymization: replace PII and secrets with surrogates."""
