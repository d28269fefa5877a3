"""Structured Streaming jobs that consume the live feed and a landing folder of CSV files."""
