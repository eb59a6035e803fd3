"""Structured Streaming jobs over the landing folder of the detection feed."""
