"""Price analytics over the clean table."""
