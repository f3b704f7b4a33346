"""Health reports for the feed, the log, the archive and their payloads."""
