"""Synthetic test tables and helpers for comparing results."""
