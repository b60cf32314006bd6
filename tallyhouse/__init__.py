"""Data cleaning and daily panel analytics on Apache Spark."""

__version__ = "0.1.0"
