"""The canonical long price table, stored as Parquet partitioned by curve,
market, year and month.

Writes use dynamic partition overwrite, so only the partitions present in the
new rows are replaced and every other month stays as it was. Whole-row
duplicates are removed first, with map-side combining, then the distinct rows
are range-partitioned on the partition columns, node and hour: each task
writes a few files of a contiguous range, and a month or node that holds most
of the rows is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmpflow.schemas import PRICES

PARTITION_COLUMNS = ["curve", "iso", "year", "month"]


def write_prices(prices: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace the touched (curve, iso, year, month) partitions at `path` with
    the distinct rows of `prices`."""
    spark = prices.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        prices.select(*[f.name for f in PRICES.fields])
        .dropDuplicates()
        .repartitionByRange(n, *PARTITION_COLUMNS, "node", "date")
        .sortWithinPartitions(*PARTITION_COLUMNS, "node", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """The price table with its declared types (partition values are never
    re-inferred, so a node or month like `007` keeps its text)."""
    rows = spark.read.schema(PRICES).parquet(path).select(*[f.name for f in PRICES.fields])
    # A month that lost all its rows holds one without a node in their place.
    return rows.where("node is not null")
