"""Distributed linear algebra for large matrices."""
