"""Output sinks. Files are never overwritten or deleted, so a failed write causes no data loss."""
