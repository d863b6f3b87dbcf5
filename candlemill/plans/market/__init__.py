"""Queries across all tickers."""
