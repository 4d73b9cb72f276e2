"""Collaborative filtering on a sparse rating matrix, without converting it to a dense one."""
