"""Structured Streaming jobs: the live bar aggregator and its variants."""
