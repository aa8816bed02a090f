"""Builders for row-level Spark SQL expressions.

Each function takes column names or expressions and returns a SQL string for ``selectExpr``, ``where``, ``F.expr``
or ``spark.sql``. The expressions use only built-in functions, so they run in the JVM and work on both batch and
streaming DataFrames.
"""
