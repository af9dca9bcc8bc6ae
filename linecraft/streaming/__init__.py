"""Structured Streaming versions of the word count and the lookup join."""
