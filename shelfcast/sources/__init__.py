"""Readers and writers for tables, CSV files and models on any file system Spark supports."""
