"""Structured Streaming jobs over the patient line feed."""
