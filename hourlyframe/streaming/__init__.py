"""Structured Streaming jobs that keep tables current as landings arrive."""
