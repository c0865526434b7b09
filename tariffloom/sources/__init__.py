"""I/O for source tables, CSV files, databases, persisted tables and scratch space."""
