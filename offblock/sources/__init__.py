"""Readers and writers for datasets, upload files, the warehouse, JSON Lines and JDBC."""
