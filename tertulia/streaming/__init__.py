"""Structured Streaming jobs: running aggregates, feeds and consumers with checkpoints."""
