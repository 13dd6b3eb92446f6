"""CLI for streaming jobs (configured through environment variables), batch jobs and predefined queries."""
