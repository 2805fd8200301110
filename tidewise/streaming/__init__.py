"""Structured Streaming and incremental jobs over the readings feed."""
