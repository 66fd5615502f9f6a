"""Structured Streaming jobs: continuous cleaning, loading and aggregation."""
