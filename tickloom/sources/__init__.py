"""Readers and writers for input tables, the feature dataset, scalers, runs and keyed tables."""
