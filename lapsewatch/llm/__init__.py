"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and tokenization.

Nothing else in the library depends on this package. Its modules are Spark jobs; ``kernels`` contains the NumPy
routines that some of them run inside tasks.
"""
