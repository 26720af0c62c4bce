"""Structured Streaming jobs over the clickstream."""
