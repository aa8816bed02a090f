"""Predefined queries that take a session and an input table or installation directory and return a DataFrame.

They only compose operators and jobs. A query that changes state runs its job in a new installation in the cluster's
shared directory, layered over the input directory, and returns the stored result; the input is never modified.
The ``*_sql`` modules reimplement the queries in DuckDB SQL as an independent check.
"""
