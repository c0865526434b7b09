"""Jobs that model daily meter load profiles."""
