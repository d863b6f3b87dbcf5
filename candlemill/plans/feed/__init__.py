"""Queries on raw API responses."""
