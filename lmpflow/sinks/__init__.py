"""Writers: single gzip CSV files, keyed files at fixed names, the canonical
Parquet price table and the ingest log."""
