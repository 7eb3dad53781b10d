"""Flight delay analytics on Spark: from raw CSV files to scored trip requests."""

__version__ = "0.1.0"
