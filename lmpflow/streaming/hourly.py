"""Streaming hourly feeds.

* Day-ahead rows are normalised row by row; each micro-batch writes its
  hourly rows and its quarantined rows as the batch's own partition, so a
  batch replayed after a restart replaces itself instead of adding rows.
* Real-time hourly means keep sums and a count as the state of each node, flag
  and hour. A batch appends those of its own rows, as its own partition, and
  the state of an hour is their total, so a row arriving however late revises
  its hour. No executor holds the hours of the whole history in memory.
* Ancillary-service hours depend on the whole day (completeness), so each
  batch recomputes every delivery date it touches from all rows received so
  far and records the new version of those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmpflow.functions.clock import flag_code, hour_start, report_date
from lmpflow.functions.prices import mean_from_parts, mean_parts
from lmpflow.operators.feeds import as_hourly, dam_hourly
from lmpflow.operators.validate import key_fields_ok, quarantine, with_checks
from lmpflow.schemas import AS_CURVES


def epoch_write(df: DataFrame, path: str, epoch: int) -> None:
    """Write a batch's rows as its own partition, `epoch`, of the table at `path`."""
    # Written to its folder directly: Spark would sort rows that it partitions itself.
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def start_dam_stream(raw_stream: DataFrame, out_path: str, quarantine_path: str, checkpoint: str, trigger_once=True):
    """Normalise streaming day-ahead rows into `out_path` (quarantine beside)."""

    def run(batch: DataFrame, epoch: int) -> None:
        # Reading a batch's files twice costs less than keeping its rows in memory.
        epoch_write(dam_hourly(batch), out_path, epoch)
        epoch_write(quarantine(batch, "dam"), quarantine_path, epoch)

    w = raw_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if trigger_once else w).start()


def dam_stream_result(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select("date", "node", "dam", "repeated_hour_flag")


def rtm_partial_sums(raw: DataFrame) -> DataFrame:
    """Sums and counts of usable prices per node, flag and hour."""
    checked = with_checks(raw, "rtm").where(key_fields_ok() & F.col("SettlementPointName").isNotNull())
    p = F.col("SettlementPointPrice")
    price = F.when(~F.isnan(p), p)
    return checked.groupBy(
        F.col("SettlementPointName").alias("node"),
        flag_code("DSTFlag").alias("repeated_hour_flag"),
        hour_start(F.col("_day"), F.col("_hour")).alias("date"),
    ).agg(*mean_parts(price))


def start_rtm_stream(raw_stream: DataFrame, out_path: str, quarantine_path: str, checkpoint: str, trigger_once=True):
    """Keep hourly real-time means up to date; quarantined rows go beside."""

    def run(batch: DataFrame, epoch: int) -> None:
        epoch_write(rtm_partial_sums(batch), out_path, epoch)

    def run_rejects(batch: DataFrame, epoch: int) -> None:
        epoch_write(quarantine(batch, "rtm"), quarantine_path, epoch)

    w = raw_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint + "/hourly")
    q = raw_stream.writeStream.foreachBatch(run_rejects).option("checkpointLocation", checkpoint + "/quarantine")
    if trigger_once:
        w, q = w.trigger(availableNow=True), q.trigger(availableNow=True)
    return w.start(), q.start()


def rtm_stream_result(spark: SparkSession, out_path: str) -> DataFrame:
    """Current hourly means, from the sums of all batches."""
    hours = spark.read.parquet(out_path).groupBy("node", "repeated_hour_flag", "date").agg(
        F.try_sum("price_micros").alias("price_micros"),
        *[F.sum(part).alias(part) for part in ("price_sum", "price_size", "price_count")],
    )
    return hours.where(F.col("price_count") > 0).select(
        "node", "repeated_hour_flag", mean_from_parts(*(F.col(part) for part in ("price_micros", "price_sum", "price_size", "price_count"))).alias("rtm"), "date"
    )


def start_as_stream(raw_stream: DataFrame, rows_path: str, out_path: str, quarantine_path: str, checkpoint: str, trigger_once=True):
    """Recompute complete ancillary-service hours of every touched delivery date."""
    spark = raw_stream.sparkSession

    def run(batch: DataFrame, epoch: int) -> None:
        dated = batch.withColumn("_row_day", report_date("DeliveryDate"))
        epoch_write(dated, rows_path, epoch)
        epoch_write(quarantine(batch, "as"), quarantine_path, epoch)
        touched = dated.where(F.col("_row_day").isNotNull()).select(F.col("_row_day").alias("day")).distinct()
        so_far = spark.read.parquet(rows_path).join(
            touched.withColumnRenamed("day", "_row_day"), "_row_day", "left_semi"
        ).drop("_row_day", "epoch")
        hours = as_hourly(so_far).withColumn("day", F.to_date("date"))
        versions = touched.join(hours, "day", "left")
        epoch_write(versions, out_path, epoch)

    w = raw_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if trigger_once else w).start()


def as_stream_result(spark: SparkSession, out_path: str) -> DataFrame:
    """Hours of each delivery date as of its latest recomputation."""
    versions = spark.read.parquet(out_path)
    latest = versions.groupBy("day").agg(F.max("epoch").alias("epoch"))
    return versions.join(latest, ["day", "epoch"]).where(F.col("date").isNotNull()).select(
        "date", "repeated_hour_flag", *AS_CURVES
    )
