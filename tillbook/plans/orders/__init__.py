"""Order metrics by dimensions that are not stored in the minute table."""
