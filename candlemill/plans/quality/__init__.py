"""Queries that audit and repair the history."""
