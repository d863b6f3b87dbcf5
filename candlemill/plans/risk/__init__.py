"""Queries on volatility and downside risk."""
