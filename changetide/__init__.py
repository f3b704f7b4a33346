"""Spark jobs that ingest, archive, count, audit and analyse a stream of wiki change events."""

__version__ = "0.1.0"
