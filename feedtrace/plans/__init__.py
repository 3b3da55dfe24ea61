"""Batch jobs: each composes operators, writes its results to an output directory and returns the primary result."""
