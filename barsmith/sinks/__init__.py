"""Data sinks: versioned tables, and folder and topic sinks for streaming queries."""
