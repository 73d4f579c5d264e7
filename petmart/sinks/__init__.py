"""Sinks: where finished tables are stored and published."""
