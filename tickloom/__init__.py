"""Market features, direction models and run reports on Apache Spark."""

__version__ = "0.1.0"
