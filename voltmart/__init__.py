"""Spark jobs that turn an electricity system's Parquet extracts into warehouse tables."""

__version__ = "0.1.0"
