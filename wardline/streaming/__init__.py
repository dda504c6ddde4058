"""Structured Streaming twins of the write jobs and live counts."""
