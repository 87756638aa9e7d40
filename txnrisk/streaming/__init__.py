"""Structured Streaming jobs. Each processes records exactly once across restarts."""
