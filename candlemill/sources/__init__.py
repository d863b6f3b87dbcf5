"""Data sources and sinks: input tables, API responses, CSV files, databases and output tables."""
