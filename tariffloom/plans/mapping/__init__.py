"""Jobs that match retail to network components."""
