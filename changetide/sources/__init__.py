"""Readers for the message log, feed captures and stored tables."""
