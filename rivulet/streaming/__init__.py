"""Structured Streaming jobs: landing topics, current state, stock levels and daily metrics."""
