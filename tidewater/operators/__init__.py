"""Generic relational operators over DataFrames.

They take column names and parameters, know nothing about marine data, and
are written so that no step gathers a table or an unbounded group on the
driver or in a single task.
"""
