"""Structured Streaming jobs that keep the bronze table current."""
