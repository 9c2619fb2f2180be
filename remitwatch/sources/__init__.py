"""Readers and writers for logs, incoming CSV files and stored tables."""
