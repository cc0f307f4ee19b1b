"""Structured Streaming jobs over the line feeds: running state that survives restarts."""
