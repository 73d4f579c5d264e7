"""Structured Streaming jobs over landed sales and delivered CSV files."""
