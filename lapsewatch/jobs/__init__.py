"""Workflows that modify an installation.

Every job can be interrupted at any point and safely rerun. Jobs that take a ``batch`` name use it as an idempotency
key; training and the daily job generate their own batch names and resume an incomplete run automatically.
"""
