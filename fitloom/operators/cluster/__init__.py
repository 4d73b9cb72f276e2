"""Clustering algorithms and cluster quality metrics."""
