"""Readers: the Parquet tables, report files (CSV and zip), raw bytes and the
published gzip CSV layout."""
