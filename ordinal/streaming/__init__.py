"""Structured Streaming jobs that incrementally maintain sequences, totals, ranks and products."""
