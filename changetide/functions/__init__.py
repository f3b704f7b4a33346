"""Column expressions for timestamps, JSON strings, server-sent events and edit summaries."""
