"""Streaming jobs over forum feeds (posts, comments, badges)."""
