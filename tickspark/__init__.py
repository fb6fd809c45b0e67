"""Ingestion, storage, streaming and analytics for cryptocurrency price ticks with PySpark."""

__version__ = "0.1.0"
