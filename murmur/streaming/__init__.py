"""Structured Streaming jobs: scoring, engagement, dashboard panels, topics."""
