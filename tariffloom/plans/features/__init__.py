"""Feature engineering jobs for vector and text columns."""
