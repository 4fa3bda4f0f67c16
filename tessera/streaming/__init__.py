"""Structured Streaming jobs and batch upserts over appended files."""
