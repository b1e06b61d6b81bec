"""Structured Streaming jobs that keep curated tables current as raw files land."""
