"""Readers and writers for Parquet tables, CSV exports, JSON reports and the model registry."""
