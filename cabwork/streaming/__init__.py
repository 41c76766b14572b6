"""Structured Streaming jobs over the trip feeds, the run log and landed files."""
