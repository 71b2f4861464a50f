"""Jobs: the batch extraction, its incremental form and the named queries."""
