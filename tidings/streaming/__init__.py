"""Structured Streaming jobs over a landing folder of status records or text lines."""
