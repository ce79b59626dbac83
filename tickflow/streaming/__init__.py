"""Structured Streaming jobs over the message topics and the payload landing."""
