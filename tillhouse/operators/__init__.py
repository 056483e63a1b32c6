"""Reusable DataFrame operators from which the jobs are built.

They are designed for skewed data, where a single key may hold a third of all rows: they aggregate
before shuffling, and split ordered groups into blocks before applying window functions.
"""
