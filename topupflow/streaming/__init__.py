"""Structured Streaming jobs: the live reports and the archived-file replay."""
