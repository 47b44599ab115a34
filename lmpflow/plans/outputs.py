"""Output jobs: the canonical price table, the merge of all day-ahead rows,
single gzip CSV files and the keyed published layout, each read back so the
result shows exactly what was written."""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lmpflow.operators.feeds import dam_hourly
from lmpflow.operators.merge import PUBLISHED_COLUMNS, series_rows
from lmpflow.operators.reshape import as_curves_long
from lmpflow.plans.feeds import as_daily, dam_daily, rtm_chosen_hourly
from lmpflow.plans.publish import publish
from lmpflow.schemas import ISO
from lmpflow.session import work_dir
from lmpflow.sinks.keyed_files import write_csv_gz, write_keyed_csv
from lmpflow.sinks.prices_table import read_prices, write_prices
from lmpflow.sources.objects import filesystem, map_objects
from lmpflow.sources.published import scan_published_rows
from lmpflow.sources.reports import rows as decoded_rows
from lmpflow.sources.reports import parse_csv, scan_reports
from lmpflow.sources.tables import raw_table, read_table


def prices_rows(listing: DataFrame, dam_raw: DataFrame, as_raw: DataFrame, rtm_raw: DataFrame) -> DataFrame:
    """Every feed as rows of the canonical price table (the writer removes
    whole-row duplicates)."""
    return canonical_rows(dam_daily(listing, dam_raw), as_daily(listing, as_raw), rtm_chosen_hourly(listing, rtm_raw))


def canonical_rows(dam: DataFrame, as_: DataFrame, rtm: DataFrame) -> DataFrame:
    """The hourly rows of the three feeds under one set of columns."""
    dam = dam.select(F.lit("dam").alias("curve"), "node", "date", "repeated_hour_flag", F.col("dam").alias("price"))
    rtm = rtm.select(F.lit("rtm").alias("curve"), "node", "date", "repeated_hour_flag", F.col("rtm").alias("price"))
    long = as_curves_long(as_).select("curve", F.col("hub").alias("node"), "date", "repeated_hour_flag", "price")
    rows = dam.unionByName(rtm).unionByName(long)
    return rows.select(
        "curve",
        F.lit(ISO).alias("iso"),
        "node",
        "date",
        F.col("repeated_hour_flag").cast("int").alias("repeated_hour_flag"),
        "price",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
    )


def build_prices_table(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Build (or refresh the touched partitions of) the price table at `path`."""
    rows = prices_rows(
        read_table(spark, root, "report_files"),
        raw_table(spark, root, "dam"),
        raw_table(spark, root, "as"),
        raw_table(spark, root, "rtm"),
    )
    write_prices(rows, path)
    return read_prices(spark, path)


def run_build_prices_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    return build_prices_table(spark, root, path or work_dir(spark, "prices"))


def merge_monthly(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Merge every day-ahead report row (no file choice) into the published
    history given by published_rows, writing only the touched keys."""
    new = series_rows(dam_hourly(raw_table(spark, root, "dam")), "dam", "node", "dam")
    existing = read_table(spark, root, "published_rows")
    return publish(spark, new, out_root or work_dir(spark, "merged-dam"), existing=existing)


def run_merge_monthly(spark: SparkSession, root: str) -> DataFrame:
    return merge_monthly(spark, root)


HOURLY_DAM_FILE = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("node", T.StringType()),
        T.StructField("dam", T.DoubleType()),
        T.StructField("repeated_hour_flag", T.IntegerType()),
    ]
)


def read_csv_members(members: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Rows of one gzip CSV file with a header, bound by name.

    `members` says where the file's gzip members lie, as `write_csv_gz` returns
    it, so that many tasks read one file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, whole = filesystem(path)
        with fs.open_input_file(whole) as source:
            with gzip.GzipFile(fileobj=source) as text:
                header = text.readline()
            for batch in batches:
                for start, size in zip(batch.column("start").to_pylist(), batch.column("bytes").to_pylist()):
                    source.seek(start)
                    yield from parse_csv(header + gzip.decompress(source.read(size)), schema).to_batches(10_000)

    filled = members.where("rows > 0").select("start", "bytes")
    return filled.repartition(max(2, members.sparkSession.sparkContext.defaultParallelism * 2), "start").mapInArrow(read, schema)


def write_hourly_dam_file(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write all hourly day-ahead rows as one gzip CSV at `target` (replacing
    it) and return the rows read back from that file."""
    hourly = dam_hourly(raw_table(spark, root, "dam"))
    members = write_csv_gz(hourly, target, ["date", "node", "dam", "repeated_hour_flag"])
    return read_csv_members(members, target, HOURLY_DAM_FILE)


def run_write_csv_gz(spark: SparkSession, root: str) -> DataFrame:
    target = work_dir(spark, "csv-gz") + "/dam_hourly.csv.gz"
    return write_hourly_dam_file(spark, root, target)


def write_partitioned(published: DataFrame, target_root: str) -> DataFrame:
    """Write each key's rows (date, price, repeated_hour_flag, in line_no
    order) to its own gzip CSV under `target_root`; returns, per key, the
    number of data lines read back from the written file."""
    write_keyed_csv(published, target_root, order_by=["line_no"], layout="plain",
                    data_columns=["date", "price", "repeated_hour_flag"])
    keys = published.select(F.col("output_key").alias("file_key")).distinct()
    schema = T.StructType(
        [
            T.StructField("date", T.TimestampNTZType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("repeated_hour_flag", T.IntegerType()),
        ]
    )
    back = decoded_rows(scan_reports(keys, target_root, schema, on_error="fail"))
    return back.groupBy(F.col("file_key").alias("output_key")).agg(F.count("*").alias("rows"))


def run_write_partitioned(spark: SparkSession, root: str) -> DataFrame:
    return write_partitioned(read_table(spark, root, "published_rows"), work_dir(spark, "keyed"))


def publish_layout(published: DataFrame, target_root: str) -> DataFrame:
    """Write one file per key of `published` in the published layout and read
    every file back as typed rows with their line positions."""
    write_keyed_csv(published, target_root, order_by=["line_no"], layout="published")
    keys = published.select("output_key").distinct()
    return scan_published_rows(keys, target_root).select(*PUBLISHED_COLUMNS)


def run_publish_monthly_layout(spark: SparkSession, root: str) -> DataFrame:
    return publish_layout(read_table(spark, root, "published_rows"), work_dir(spark, "layout"))


CHECKSUM_SCHEMA = T.StructType(
    [
        T.StructField("output_key", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("text_sha256", T.StringType()),
    ]
)


def _checksums(key: str, data: bytes) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([key]),
            pa.array([len(data)], pa.int64()),
            pa.array([hashlib.sha256(data).hexdigest()]),
            pa.array([hashlib.sha256(gzip.decompress(data)).hexdigest()]),
        ],
        names=[f.name for f in CHECKSUM_SCHEMA.fields],
    )


def publish_checksums(published: DataFrame, target_root: str) -> DataFrame:
    """Publish every key and report the bytes written: size, SHA-256 of the
    gzip file and of its CSV text.

    Files hold pandas CSV text (no index, `yyyy-MM-dd HH:mm:ss` times,
    shortest float repr, empty nulls) compressed with gzip level 9 and a zero
    header time, so equal rows in equal order always give equal bytes and
    downstream checksums stay stable across reruns.
    """
    write_keyed_csv(published, target_root, order_by=["line_no"], layout="published")
    keys = published.select(F.col("output_key").alias("file_key")).distinct()
    return map_objects(keys, target_root, _checksums, CHECKSUM_SCHEMA)


def run_publish_identical_bytes(spark: SparkSession, root: str) -> DataFrame:
    return publish_checksums(read_table(spark, root, "published_rows"), work_dir(spark, "bytes"))
