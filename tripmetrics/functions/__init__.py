"""Column expressions for JSON payloads, timestamps, trip metrics and glob patterns."""
