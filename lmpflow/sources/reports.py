"""Report file scans: CSV, zip archives of CSVs and published gzip CSVs.

Files are decoded in Spark tasks with `pyarrow.csv`, one object at a time.
Columns are bound by header name, never by position, so files whose columns
come in another order read correctly, and a file that lacks a declared column
is an error (or a reject, when asked) rather than a silent swap of values.
Empty fields and `NaN` read as null unless they are quoted text. Every data row keeps its source key and
its 1-based data line.

Each scan returns rows and, in `rejects`, one row per unreadable file with a
reason, so corrupt archives and junk never vanish silently.
"""

from __future__ import annotations

import gzip
import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lmpflow.schemas import REPORT_SCHEMAS
from lmpflow.sources.objects import map_objects

NULL_TOKENS = ["", "NaN"]

_ARROW_TYPES = {
    T.StringType: pa.string(),
    T.DoubleType: pa.float64(),
    T.IntegerType: pa.int32(),
    T.LongType: pa.int64(),
    T.TimestampNTZType: pa.timestamp("us"),
}


class MissingColumns(ValueError):
    """A CSV header lacks a declared column."""


def _arrow_type(dt: T.DataType) -> pa.DataType:
    return _ARROW_TYPES[type(dt)]


def decoded_schema(schema: T.StructType) -> T.StructType:
    """Output of a decoder: file_key, line_no, the declared columns and `_error`."""
    return T.StructType(
        [T.StructField("file_key", T.StringType()), T.StructField("line_no", T.IntegerType())]
        + list(schema.fields)
        + [T.StructField("_error", T.StringType())]
    )


def parse_csv(data: bytes, schema: T.StructType) -> pa.Table:
    """Parse CSV bytes with a header into the declared columns, bound by name."""
    names = [f.name for f in schema.fields]
    opts = pacsv.ConvertOptions(
        column_types={f.name: _arrow_type(f.dataType) for f in schema.fields},
        null_values=NULL_TOKENS,
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
        timestamp_parsers=["%Y-%m-%d %H:%M:%S", pacsv.ISO8601],
    )
    table = pacsv.read_csv(io.BytesIO(data), convert_options=opts)
    missing = [n for n in names if n not in table.column_names]
    if missing:
        raise MissingColumns("header lacks " + ", ".join(missing))
    table = table.select(names)
    for i, column in enumerate(table.columns):
        if pa.types.is_floating(column.type):
            table = table.set_column(i, names[i], pc.if_else(pc.is_nan(column), None, column))
    return table


ZIP_MAGIC = (b"PK\x03\x04", b"PK\x05\x06")
GZIP_MAGIC = b"\x1f\x8b"


def csv_members(key: str, data: bytes, container: str = "sniff") -> list[bytes]:
    """The CSV payloads of one object, in order.

    With `container="sniff"` the bytes decide: a zip archive gives each of its
    file members in archive order, gzip data its decompressed bytes, anything
    else itself. `"suffix"` goes by the key: `.csv` or `.zip`, exact and in lower
    case, and anything else is an error. `"zip"` insists on an archive (anything else is an error) and
    `"csv"` takes the bytes as they are.
    """
    if container == "suffix":
        container = key[-4:].removeprefix(".")
        if key[-4:] not in (".csv", ".zip"):
            raise ValueError("neither .csv nor .zip")
    if container == "csv":
        return [data]
    if container == "zip" or data[:4] in ZIP_MAGIC:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            return [z.read(i) for i in z.infolist() if not i.is_dir()]
    if data[:2] == GZIP_MAGIC:
        return [gzip.decompress(data)]
    return [data]


def _batch(key: str, table: pa.Table | None, schema: T.StructType, first_line: int, error: str | None) -> pa.RecordBatch:
    out = decoded_schema(schema)
    n = 0 if table is None else table.num_rows
    arrays = [pa.array([key] * max(n, 1 if error else 0), pa.string())]
    if error is not None:
        arrays.append(pa.array([None], pa.int32()))
        for f in schema.fields:
            arrays.append(pa.nulls(1, _arrow_type(f.dataType)))
        arrays.append(pa.array([error], pa.string()))
    else:
        arrays.append(pa.array(range(first_line, first_line + n), pa.int32()))
        for f in schema.fields:
            arrays.append(table.column(f.name).combine_chunks().cast(_arrow_type(f.dataType)))
        arrays.append(pa.nulls(n, pa.string()))
    return pa.RecordBatch.from_arrays(arrays, names=[f.name for f in out.fields])


def decoder(schema: T.StructType, on_error: str = "reject", container: str = "sniff"):
    """A `decode(key, bytes)` function for `map_objects`.

    Data lines are numbered from 1 across an archive's members. With
    `on_error="reject"` an unreadable object yields one row whose `_error`
    holds the reason; with `on_error="fail"` the task raises.
    """

    def decode(key: str, data: bytes) -> Iterator[pa.RecordBatch]:
        try:
            tables = [parse_csv(m, schema) for m in csv_members(key, data, container)]
        except Exception as exc:
            if on_error == "fail":
                raise ValueError(f"{key}: {exc}") from exc
            yield _batch(key, None, schema, 0, f"{type(exc).__name__}: {exc}")
            return
        line = 1
        for t in tables:
            if t.num_rows:
                yield _batch(key, t, schema, line, None)
            line += t.num_rows

    return decode


def scan_reports(
    keys: DataFrame,
    root: str,
    schema: T.StructType,
    on_error: str = "reject",
    container: str = "sniff",
    partitions: int | None = None,
) -> DataFrame:
    """Decode every listed report object (CSV, gzip CSV or zip of CSVs) under
    `root` into file_key, line_no, the declared columns and `_error`."""
    return map_objects(keys, root, decoder(schema, on_error, container), decoded_schema(schema), partitions)


def rows(decoded: DataFrame) -> DataFrame:
    """The data rows of a decoded scan."""
    return decoded.where(F.col("_error").isNull()).drop("_error")


def rejects(decoded: DataFrame) -> DataFrame:
    """One row per unreadable object: file_key, reason."""
    return decoded.where(F.col("_error").isNotNull()).select("file_key", F.col("_error").alias("reason"))


def scan_csv(keys: DataFrame, root: str, feed: str, on_error: str = "fail") -> DataFrame:
    """CSV report files of one feed, columns bound by header name. A file
    lacking a declared column fails the scan unless `on_error="reject"`."""
    return rows(scan_reports(keys, root, REPORT_SCHEMAS[feed], on_error))


def scan_many_files(keys: DataFrame, root: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """Any number of listed report objects in one scan: (rows, rejects).
    Listed keys without an object add no rows; no keys gives an empty table."""
    decoded = scan_reports(keys, root, REPORT_SCHEMAS[feed], "reject")
    return rows(decoded), rejects(decoded)


def scan_zip_csv(keys: DataFrame, root: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """Zip archives of report CSVs: (rows of every member, unreadable archives)."""
    decoded = scan_reports(keys, root, REPORT_SCHEMAS[feed], "reject", container="zip")
    return rows(decoded), rejects(decoded)


def scan_by_suffix(keys: DataFrame, root: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """Route listed keys by suffix: `.csv` and `.zip` (exact, lower case) are
    decoded, any other suffix is not opened. Returns (rows, rejects)."""
    readable = keys.where(F.col("file_key").endswith(".csv") | F.col("file_key").endswith(".zip"))
    decoded = scan_reports(readable, root, REPORT_SCHEMAS[feed], "reject", container="suffix")
    return rows(decoded), rejects(decoded)
