"""The history of each day-ahead price: which price was known when.

A report file reveals prices at the instant it was last modified. What each
hour's price was at each such instant is kept as a table of observations. It can
take in files in any order and more than once; the versions, with the time span
in which each was the known price, are read off it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmpflow.operators.feeds import dam_hourly
from lmpflow.sources.tables import raw_table, read_table

HOUR = ["node", "date", "repeated_hour_flag"]


def _last_of_instant(rows: DataFrame) -> DataFrame:
    """Of prices for the same hour and instant, that of the largest key and line."""
    last = F.max(F.struct("source_key", "line_no", "price")).alias("last")
    return rows.groupBy(*HOUR, "known_from").agg(last).select(*HOUR, "known_from", "last.*")


def observations(dam_raw: DataFrame, listing: DataFrame) -> DataFrame:
    """The price of every hour at each instant at which a listed file gave one:
    the hour, `known_from`, `source_key`, `line_no` and `price`."""
    files = listing.select("file_key", F.col("modified_at").alias("known_from"))
    rows = dam_hourly(dam_raw, keep=["file_key", "line_no"]).join(files, "file_key")
    return _last_of_instant(rows.select(*HOUR, "known_from", F.col("file_key").alias("source_key"), "line_no", F.col("dam").alias("price")))


def merge_observations(known: DataFrame, new: DataFrame) -> DataFrame:
    """Observations of both tables. Order and repeats make no difference."""
    return _last_of_instant(known.unionByName(new))


def price_versions(observed: DataFrame) -> DataFrame:
    """One row per version of an hour's price, known from `known_from` up to
    `known_to` (excluded; null for the version that still holds).

    Observations that repeat the price before them start no version. An hour has
    one observation for each file that carries it, so its group stays small.
    """
    in_time = Window.partitionBy(*HOUR).orderBy("known_from")
    changed = observed.withColumn("before", F.lag("price").over(in_time)).where(~F.col("price").eqNullSafe(F.col("before")))
    return changed.select(*HOUR, "price", "known_from", F.lead("known_from").over(in_time).alias("known_to"), "source_key")


def run_price_versions(spark: SparkSession, root: str) -> DataFrame:
    return price_versions(observations(raw_table(spark, root, "dam"), read_table(spark, root, "report_files")))
