"""Structured Streaming jobs over a landing folder that keeps receiving files."""
