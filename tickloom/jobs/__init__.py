"""Batch jobs that read a directory of input tables and write their results to a workspace."""
