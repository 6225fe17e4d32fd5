"""Structured Streaming jobs: topic and signal streams."""
