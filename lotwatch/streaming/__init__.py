"""Structured Streaming jobs that keep alert tables current as changes arrive."""
