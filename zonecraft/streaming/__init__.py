"""Structured Streaming versions of the zone jobs and landing checks."""
