"""Readers and writers for source tables, CSV files, stored tables, the catalog and relational databases."""
