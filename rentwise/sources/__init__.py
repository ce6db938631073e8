"""Readers and writers: Parquet tables, station files, CSV exports and feature files."""
