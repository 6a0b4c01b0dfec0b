"""Readers of landed data: Parquet tables, NDJSON, CSV and zip exports, paged APIs."""
