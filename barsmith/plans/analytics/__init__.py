"""Indicators, statistics and models."""
