"""Structured Streaming jobs over polled bars and the tick feed."""
