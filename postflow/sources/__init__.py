"""Readers and writers for tables and delimited files."""
