"""Structured Streaming jobs. Each function connects a feed to its sinks and returns a runnable ``StreamJob``."""
