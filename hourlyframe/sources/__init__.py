"""Readers of landed tables, the archive fetch, and dataset writers."""
