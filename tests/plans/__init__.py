"""End-to-end job tests."""
