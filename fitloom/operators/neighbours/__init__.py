"""Nearest-neighbour search that avoids all-pairs comparison, and voting among the neighbours."""
