"""Structured Streaming versions of the log and dump jobs."""
