"""Batch analyses of the loaded tables.

Each analysis is a function that takes DataFrames. The matching ``query_`` function runs it against
the tables in a data directory.
"""
