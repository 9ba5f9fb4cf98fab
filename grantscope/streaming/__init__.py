"""Structured Streaming jobs over the published-project message stream."""
