"""Exploratory statistics and aggregations for charts."""
