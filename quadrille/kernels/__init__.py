"""NumPy kernels that run inside Spark tasks, on one Arrow batch or one grid cell at a time."""
