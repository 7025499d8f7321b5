"""Partitioning utilities: spatial grids, salting, size checks and checkpointing."""
