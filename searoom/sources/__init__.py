"""Readers and writers for Parquet tables, CSV archives and search exports."""
