"""Structured Streaming jobs: current state, hourly counts and the streaming sync."""
