"""Structured Streaming jobs that incrementally update datasets as new lines are published."""
