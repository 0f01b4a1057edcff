"""Spark pipelines for marketing campaign data: ingestion, cleaning, warehousing, data marts, streaming and ML."""

__version__ = "0.1.0"
