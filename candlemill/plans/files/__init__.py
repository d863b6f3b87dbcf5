"""Queries on CSV files."""
