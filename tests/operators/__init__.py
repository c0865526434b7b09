"""Tests for DataFrame transformations."""
