"""Structured Streaming jobs over the readings and prediction tables."""
