"""Structured Streaming jobs of the trip feed."""
