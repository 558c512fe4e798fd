"""Incremental jobs on Structured Streaming: price history loads and the volume spike stream."""
