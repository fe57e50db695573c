"""Structured Streaming versions of the complaint jobs."""
