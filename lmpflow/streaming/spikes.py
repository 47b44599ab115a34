"""Price spikes in the stream of real-time prices, one episode for each.

An episode is a session of quarter-hours whose price reaches a threshold. Each
batch joins its own episodes with those found so far, so a late row can start an
episode, make it longer or join two. Rows below the threshold are dropped before
the shuffle, and the table that is carried on holds one row per episode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmpflow.functions.clock import flag_code, hour_start
from lmpflow.operators.validate import with_checks
from lmpflow.plans.analytics import with_utc_instant
from lmpflow.sources.objects import path_exists

THRESHOLD = 250.0
#: Quarter-hours lie 15 minutes apart, and two with a pause between them 30 or more.
_GAP = "20 minutes"
_TABLE = "node string, start_utc timestamp, end_utc timestamp, intervals long, peak_price double, epoch long, place int"


def spike_episodes(raw: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Runs of quarter-hours in which a node's price reaches `threshold`.

    Returns `node`, `start_utc`, `end_utc`, `intervals` and `peak_price`. Rows that
    don't validate, intervals other than 1 to 4 and clock times that don't exist
    are left out; repeated rows and their order make no difference.
    """
    rows = with_checks(raw, "rtm").where(F.col("_reason").isNull() & F.col("DeliveryInterval").between(1, 4) & (F.col("SettlementPointPrice") >= threshold))
    timed = with_utc_instant(rows.select(
        F.rtrim("SettlementPointName").alias("node"), hour_start(F.col("_day"), F.col("_hour")).alias("date"), flag_code("DSTFlag").alias("repeated_hour_flag"),
        "DeliveryInterval", F.col("SettlementPointPrice").alias("price"),
    )).where("_valid")
    begins = F.timestamp_add("MINUTE", (F.col("DeliveryInterval") - 1) * 15, F.col("hour_start_utc"))
    episodes = timed.select("node", begins.alias("begins"), "price").groupBy("node", F.session_window("begins", _GAP).alias("run")).agg(F.max("price").alias("peak_price"))
    end = F.col("run.end") - F.expr(f"interval {_GAP}") + F.expr("interval 15 minutes")
    return _with_intervals(episodes.select("node", F.col("run.start").alias("start_utc"), end.alias("end_utc"), "peak_price"))


def _with_intervals(episodes: DataFrame) -> DataFrame:
    # A run has no pause, so its length gives the number of quarter-hours.
    minutes = F.timestamp_diff("MINUTE", F.col("start_utc"), F.col("end_utc"))
    return episodes.select("node", "start_utc", "end_utc", (minutes / 15).cast("long").alias("intervals"), "peak_price")


def joined_episodes(episodes: DataFrame) -> DataFrame:
    """Episodes of which those that overlap or follow without a pause are one."""
    in_time = Window.partitionBy("node").orderBy("start_utc")
    reached = F.max("end_utc").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    marked = episodes.withColumn("first", F.coalesce(F.col("start_utc") > reached, F.lit(True)).cast("int"))
    runs = marked.withColumn("run", F.sum("first").over(in_time)).groupBy("node", "run")
    return _with_intervals(runs.agg(F.min("start_utc").alias("start_utc"), F.max("end_utc").alias("end_utc"), F.max("peak_price").alias("peak_price")))


def start_spike_stream(raw_stream: DataFrame, out_path: str, checkpoint: str, threshold: float = THRESHOLD, trigger_once=True):
    """Keep the table of all episodes up to date.

    Each batch writes the whole table beside the one before it, so that a reader
    or a restart always finds a complete one.
    """

    def run(batch: DataFrame, epoch: int) -> None:
        found = spike_episodes(batch, threshold)
        if path_exists(out_path):
            found = joined_episodes(found.unionByName(_latest(batch.sparkSession, out_path, before=epoch)))
        named = found.withColumn("epoch", F.lit(epoch).cast("long")).withColumn("place", F.lit(epoch % 2))
        named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("place").parquet(out_path)

    w = raw_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if trigger_once else w).start()


def _latest(spark: SparkSession, out_path: str, before: int | None = None) -> DataFrame:
    tables = spark.read.schema(_TABLE).parquet(out_path)
    if before is not None:
        tables = tables.where(F.col("epoch") < before)
    last = tables.agg(F.max("epoch").alias("epoch"))
    return tables.join(last, "epoch").drop("epoch", "place")


def spike_stream_result(spark: SparkSession, out_path: str) -> DataFrame:
    """All episodes as of the last batch."""
    return _latest(spark, out_path)
