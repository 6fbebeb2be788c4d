"""Structured Streaming jobs: scoring sessions, live reports and deduplication."""
