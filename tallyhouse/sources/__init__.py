"""Data sources and sinks: CSV feeds, Parquet datasets and catalog tables."""
