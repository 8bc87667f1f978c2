"""Incremental jobs on Structured Streaming: committed deliveries, landed files and records."""
