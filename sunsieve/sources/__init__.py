"""Readers for the input tables, landed message files, the message bus and logger CSV files."""
