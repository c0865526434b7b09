"""Tests for data readers and writers."""
