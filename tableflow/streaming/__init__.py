"""Structured Streaming jobs: file-arrival streams and the running user-year score report."""
