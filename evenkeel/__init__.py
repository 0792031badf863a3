"""Tabular classification on Spark: from raw CSV files to evaluated, deployable binary classifiers."""

__version__ = "0.1.0"
