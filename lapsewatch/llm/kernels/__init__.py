"""NumPy kernels that process a task's rows one bounded-size chunk at a time."""
