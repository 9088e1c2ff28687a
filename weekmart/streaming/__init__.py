"""Structured Streaming jobs over delivery tables."""
