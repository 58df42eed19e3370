"""Structured Streaming jobs: files land and merge as they arrive."""
