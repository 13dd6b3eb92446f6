"""Queries that run the streaming jobs over a replay of a captured topic."""
