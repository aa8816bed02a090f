"""Readers and writers for input tables, CSV files, a relational database and installation storage."""
