"""Lineage, arrival checks and broker metrics for file-based data feeds, on Spark."""

__version__ = "0.1.0"
