"""Readers and writers for input directories, CSV files, stage outputs, versioned tables and SQL databases."""
