"""Lazy DataFrame operators; each returns a DataFrame and never collects."""
