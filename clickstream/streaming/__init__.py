"""Structured Streaming jobs: the ad-click blacklist and per-batch word counts."""
