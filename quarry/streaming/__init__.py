"""Structured Streaming jobs that keep aggregates and keyed tables current as rows arrive."""
