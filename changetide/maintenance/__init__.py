"""Idempotent batch jobs that repair and reorganize stored tables."""
