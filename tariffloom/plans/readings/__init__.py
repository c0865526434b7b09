"""Jobs that validate, deduplicate and aggregate meter readings."""
