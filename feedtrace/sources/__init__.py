"""Readers that load tables, files and topics into DataFrames with fixed schemas."""
