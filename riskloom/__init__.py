"""Compute risk scores from raw company incident feeds with Spark."""

__version__ = "0.1.0"
