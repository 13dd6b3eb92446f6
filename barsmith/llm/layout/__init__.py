"""Corpus layout for training: shards, token files and packed sequences."""
