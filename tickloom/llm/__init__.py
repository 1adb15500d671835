"""Operators that prepare text for training language models. Nothing else in tickloom depends on them.

Unless documented otherwise, each operator preserves all input rows, including duplicates, and all input columns.
Output columns overwrite input columns with the same name.
"""
