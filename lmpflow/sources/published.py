"""Reading the published monthly layout back into typed rows.

Every published file is a gzip CSV at
`actuals/{curve}/{iso}/{node}/{yyyy}/{node}_{curve}_{yyyyMM}.csv.gz` whose
header names the curve (`date,<curve>,repeated_hour_flag`, or
`repeated_hour_flag,rtm,date` for real-time). The reader binds the columns by
name for each file's own curve and numbers the data lines; a key without a
file reads as no rows.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmpflow.functions.keys import key_part
from lmpflow.schemas import PUBLISHED_ROW
from lmpflow.sources.objects import map_objects
from lmpflow.sources.reports import NULL_TOKENS, csv_members


def _decode(key: str, data: bytes) -> Iterator[pa.RecordBatch]:
    curve = key.split("/")[1]
    opts = pacsv.ConvertOptions(
        column_types={"date": pa.timestamp("us"), curve: pa.float64(), "repeated_hour_flag": pa.int32()},
        null_values=NULL_TOKENS,
        strings_can_be_null=True,
        timestamp_parsers=["%Y-%m-%d %H:%M:%S", pacsv.ISO8601],
    )
    line = 1
    for member in csv_members(key, data):
        t = pacsv.read_csv(io.BytesIO(member), convert_options=opts)
        n = t.num_rows
        if n == 0:
            continue
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([key] * n, pa.string()),
                pa.array(range(line, line + n), pa.int32()),
                t.column("date").combine_chunks().cast(pa.timestamp("us")),
                t.column(curve).combine_chunks().cast(pa.float64()),
                t.column("repeated_hour_flag").combine_chunks().cast(pa.int32()),
            ],
            names=[f.name for f in PUBLISHED_ROW.fields],
        )
        line += n


def scan_published_rows(keys: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Rows of the published files named by `keys` (column `output_key`):
    output_key, line_no, date, price, repeated_hour_flag."""
    names = keys.select(F.col("output_key").alias("file_key"))
    return map_objects(names, root, _decode, PUBLISHED_ROW, partitions)


def scan_published(keys: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Published rows with the series identity recovered from each key:
    output_key, line_no, curve, iso, node, year, date, price, repeated_hour_flag."""
    rows = scan_published_rows(keys, root, partitions)
    return rows.select(
        "output_key",
        "line_no",
        key_part("output_key", 2).alias("curve"),
        key_part("output_key", 3).alias("iso"),
        key_part("output_key", 4).alias("node"),
        key_part("output_key", 5).try_cast("int").alias("year"),
        "date",
        "price",
        "repeated_hour_flag",
    )
