"""Continuously maintained query-log profiles (Structured Streaming)."""
