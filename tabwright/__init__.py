"""Tabular feature engineering and classification on Apache Spark."""

__version__ = "0.1.0"
