"""Structured Streaming jobs that keep forum aggregates current as rows arrive."""
