"""DataFrame-to-DataFrame transformations. Operators are independent of storage paths and never modify stored tables."""
