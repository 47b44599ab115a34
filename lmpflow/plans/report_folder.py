"""From a folder of report files to the price table of all feeds.

A run lists the folder, chooses one file per feed and delivery day, and decodes
the chosen files that no run has taken in before, each once. Their rows stay in a
state folder, with the files that could not be read and the rows that could not
be parsed beside them. Then the months of the price table that new or displaced
files touch are written anew.

The record of files taken in comes last. A run that stops before it changes
nothing that counts: the next one takes in the same files again and writes the
same months.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lmpflow.functions.clock import report_date
from lmpflow.functions.keys import delivery_day
from lmpflow.operators.choice import chosen_files
from lmpflow.operators.feeds import as_hourly, dam_hourly, rtm_hourly
from lmpflow.operators.validate import quarantine
from lmpflow.plans.outputs import canonical_rows
from lmpflow.schemas import AS_CURVES, ISO, PRICES, REPORT_SCHEMAS
from lmpflow.session import settled
from lmpflow.sinks.prices_table import read_prices, write_prices
from lmpflow.sources.listing import list_objects
from lmpflow.sources.objects import path_exists
from lmpflow.sources.reports import decoded_schema, scan_reports

FEEDS = ("dam", "as", "rtm")
_RECORD = "file_key string, feed string, taken boolean, run int"


@dataclass
class FolderState:
    """Tables that runs leave behind under one folder."""

    spark: SparkSession
    root: str

    def _read(self, name: str, schema) -> DataFrame:
        path = f"{self.root}/{name}"
        reader = self.spark.read.schema(schema)
        return reader.parquet(path) if path_exists(path) else self.spark.createDataFrame([], schema)

    def record(self) -> DataFrame:
        """Files that runs took in or gave up: file_key, feed, taken, run."""
        return self._read("files", _RECORD)

    def in_use(self) -> DataFrame:
        """The files whose rows count: file_key, feed and the run that read them."""
        last = self.record().groupBy("file_key", "feed").agg(F.max(F.struct("run", "taken")).alias("last"))
        return last.where("last.taken").select("file_key", "feed", F.col("last.run").alias("run"))

    def decoded(self, feed: str) -> DataFrame:
        """Rows of all files that runs read, and in `_error` why a file gave none."""
        return self._read(f"reports/{feed}", decoded_schema(REPORT_SCHEMAS[feed]).add("run", T.IntegerType()))

    def rejects(self) -> DataFrame:
        """Files that could not be read: file_key, reason, run."""
        return self._read("rejects", "file_key string, reason string, run int")

    def quarantine(self, feed: str) -> DataFrame:
        """Rows whose date, hour or flag does not parse, with the reason."""
        schema = decoded_schema(REPORT_SCHEMAS[feed])
        names = [f for f in schema.fields if f.name != "_error"]
        return self._read(f"quarantine/{feed}", T.StructType(names).add("reason", T.StringType()).add("run", T.IntegerType()))


def _month(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM")


def take_in_reports(spark: SparkSession, folder: str, state: str, prices: str) -> DataFrame:
    """Bring the price table at `prices` up to date with the files in `folder`.

    `state` is a folder of this job alone; see `FolderState` for the tables in it.
    Returns the whole price table. Repeated runs leave the same table as one run
    over all files.
    """
    kept = FolderState(spark, state.rstrip("/"))
    chosen = chosen_files(list_objects(spark, folder)).select("file_key", "feed")
    before = settled(kept.in_use(), "files-in-use")
    run = (kept.record().agg(F.max("run")).first()[0] or 0) + 1
    added = chosen.join(before, ["file_key", "feed"], "left_anti").withColumn("taken", F.lit(True))
    dropped = before.select("file_key", "feed").join(chosen, ["file_key", "feed"], "left_anti").withColumn("taken", F.lit(False))
    changes = settled(added.unionByName(dropped).withColumn("run", F.lit(run)), "file-changes")
    if changes.isEmpty():
        return read_prices(spark, prices) if path_exists(prices) else spark.createDataFrame([], PRICES)

    now = before.join(changes, "file_key", "left_anti").unionByName(changes.where("taken").drop("taken"))
    hourly, touched = {}, []
    for feed in FEEDS:
        own = changes.where((F.col("feed") == feed) & F.col("taken"))
        # Written over if an earlier try of this run left some.
        scan_reports(own, folder, REPORT_SCHEMAS[feed], container="suffix").write.mode("overwrite").parquet(f"{kept.root}/reports/{feed}/run={run}")
        decoded = kept.decoded(feed)
        new = decoded.where(F.col("run") == run)
        quarantine(new.where("_error is null").drop("run", "_error"), feed).write.mode("overwrite").parquet(f"{kept.root}/quarantine/{feed}/run={run}")
        changed = decoded.join(changes.where(F.col("feed") == feed).select("file_key"), "file_key", "left_semi")
        touched.append(changed.select(F.lit(feed).alias("feed"), _month(report_date("DeliveryDate")).alias("touched")).where("touched is not null").distinct())

        rows = decoded.where("_error is null").join(now.where(F.col("feed") == feed).select("file_key", "run"), ["file_key", "run"])
        hourly[feed] = rows.withColumn("delivery_day", delivery_day("file_key"))
    errors = [kept.decoded(feed).where((F.col("run") == run) & F.col("_error").isNotNull()).select("file_key", F.col("_error").alias("reason")) for feed in FEEDS]
    errors[0].union(errors[1]).union(errors[2]).write.mode("overwrite").parquet(f"{kept.root}/rejects/run={run}")

    months = settled(touched[0].union(touched[1]).union(touched[2]), "touched-months")
    # An hour's rows all lie in its month, but a complete AS hour is judged by its whole file.
    for feed in ("dam", "rtm"):
        own = months.where(F.col("feed") == feed).select("touched")
        hourly[feed] = hourly[feed].join(own, _month(report_date("DeliveryDate")) == F.col("touched"), "left_semi")
    rows = canonical_rows(dam_hourly(hourly["dam"]), as_hourly(hourly["as"], scope=["delivery_day"]), rtm_hourly(hourly["rtm"]))
    curves = months.select(F.explode(F.when(F.col("feed") == "as", F.array(*map(F.lit, AS_CURVES))).otherwise(F.array("feed"))).alias("curve"), "touched")
    rows = rows.join(curves.withColumnRenamed("curve", "of"), (F.col("curve") == F.col("of")) & (_month("date") == F.col("touched")), "left_semi")
    # A month can lose all its rows; a row without a node then replaces the old ones.
    first = F.to_date(F.concat("touched", F.lit("-01")))
    nothing = curves.select(
        "curve", F.lit(ISO).alias("iso"), F.lit(None).cast("string").alias("node"), F.lit(None).cast("timestamp_ntz").alias("date"),
        F.lit(None).cast("int").alias("repeated_hour_flag"), F.lit(None).cast("double").alias("price"), F.year(first).alias("year"), F.month(first).alias("month"),
    )
    write_prices(rows.unionByName(nothing), prices)
    changes.drop("run").write.mode("overwrite").parquet(f"{kept.root}/files/run={run}")
    return read_prices(spark, prices)
