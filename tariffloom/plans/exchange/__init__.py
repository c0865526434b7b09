"""Data import and export jobs: extracts, databases, bulk loads and table changes."""
