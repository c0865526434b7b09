"""Tests for column expressions."""
