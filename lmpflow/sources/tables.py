"""Readers for the tables the jobs work from, stored as Parquet.

`report_files` is the bucket listing; `dam_raw`, `rtm_raw` and `as_raw` hold
the rows of the readable report files, keyed by `file_key` and `line_no`;
`published_rows` holds the rows of the published monthly files; `ingest_log`
is the provenance log. Only the named columns are selected, so the Parquet
scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "report_files": ["file_key", "size_bytes", "modified_at"],
    "dam_raw": [
        "file_key", "line_no", "DeliveryDate", "HourEnding", "SettlementPoint",
        "SettlementPointPrice", "DSTFlag",
    ],
    "rtm_raw": [
        "file_key", "line_no", "DeliveryDate", "DeliveryHour", "DeliveryInterval",
        "SettlementPointName", "SettlementPointPrice", "DSTFlag",
    ],
    "as_raw": ["file_key", "line_no", "DeliveryDate", "HourEnding", "AncillaryType", "MCPC", "DSTFlag"],
    "published_rows": ["output_key", "line_no", "date", "price", "repeated_hour_flag"],
    "ingest_log": ["file_key", "feed", "run_id", "published_at"],
}

RAW_TABLE = {"dam": "dam_raw", "as": "as_raw", "rtm": "rtm_raw"}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from `root/<name>.parquet` with its declared columns."""
    df = spark.read.parquet(table_path(root, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def raw_table(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Raw report rows of one feed (`dam`, `as`, `rtm`)."""
    return read_table(spark, root, RAW_TABLE[feed])
