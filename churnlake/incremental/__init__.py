"""Incremental updates and historical queries for stored tables."""
