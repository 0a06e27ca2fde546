"""Structured Streaming jobs: loading landing files and keeping summaries current."""
