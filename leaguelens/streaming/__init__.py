"""Incremental, restartable loads with Structured Streaming."""
