"""Structured Streaming jobs that incrementally update archives, features and scores."""
