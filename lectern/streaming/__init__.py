"""Continuous versions of the write jobs and counters, on Structured Streaming."""
