"""Spark batch loads, streaming jobs and reports for marketplace seller data."""

__version__ = "0.1.0"
