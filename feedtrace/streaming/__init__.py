"""Structured Streaming jobs that update tables incrementally and can resume from a checkpoint."""
