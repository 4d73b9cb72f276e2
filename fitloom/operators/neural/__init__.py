"""Data-parallel training of small neural networks, averaging weights across executors after each epoch."""
