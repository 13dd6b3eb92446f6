"""Filters for selecting documents suitable for training."""
