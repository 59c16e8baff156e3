"""Operators that prepare a text corpus for training language models.

Most operators add one column, ``output_col``, to the input DataFrame, replacing any existing column
of that name. ``keep`` lists the input columns to pass through and defaults to all of them. Rows are
processed independently, so duplicates are preserved and empty input produces empty output.
"""
