"""Structured Streaming jobs: staged files into raw, and raw rows into curated statistics."""
