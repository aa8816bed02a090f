"""NumPy kernels that run inside Spark tasks, on one bounded sample or one Arrow batch at a time."""
