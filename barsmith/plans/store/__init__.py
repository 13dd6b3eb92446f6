"""Queries over stored and published bars."""
