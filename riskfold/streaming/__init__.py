"""Structured Streaming jobs over arriving applications and scores."""
