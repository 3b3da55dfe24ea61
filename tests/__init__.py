"""Tests for the feedtrace library."""
