"""Predefined queries. Each takes ``(spark, data_dir)``: a SparkSession and a directory of input tables.

The ``*_sql`` modules define equivalent queries in DuckDB SQL; the tests check that the results match.
"""
