"""Structured Streaming jobs over delivered extract lines."""
