"""File arrivals: which new report file is its day's chosen file on arrival.

The listing streams in. A file is chosen on arrival when its key is smaller than
that of every earlier file of its feed and delivery day, and then displaces the
previous choice. The last choice of a day is thus its smallest key so far, and
the table of decisions is all the state that a batch needs. Each batch writes its
decisions as its own partition, so a batch repeated after a restart replaces
itself instead of deciding twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lmpflow.functions.keys import delivery_day, feed_of
from lmpflow.sources.objects import path_exists
from lmpflow.streaming.hourly import epoch_write

ARRIVAL_SCHEMA = (
    "file_key string, feed string, delivery_day date, modified_at timestamp, "
    "chosen_on_arrival boolean, displaces_key string"
)
DAY = ["feed", "delivery_day"]


def arrivals(listing: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """Arrival decisions (ARRIVAL_SCHEMA) for newly listed files (file_key, modified_at).

    `decided` holds the decisions on all files that arrived before them.
    """
    dated = listing.select(
        "file_key",
        feed_of("file_key").alias("feed"),
        delivery_day("file_key").alias("delivery_day"),
        "modified_at",
    ).where(F.col("feed").isNotNull() & F.col("delivery_day").isNotNull())
    in_order = Window.partitionBy(*DAY).orderBy(F.asc_nulls_last("modified_at"), "file_key")
    smallest = F.min("file_key").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    if decided is not None:
        last = decided.where("chosen_on_arrival").groupBy(*DAY).agg(F.min("file_key").alias("_last"))
        dated = dated.join(last, DAY, "left")
        smallest = F.least(smallest, "_last")
    seen = dated.withColumn("_smallest", smallest)
    chosen = F.col("_smallest").isNull() | (F.col("file_key") < F.col("_smallest"))
    return seen.select(
        "file_key", *DAY, "modified_at", chosen.alias("chosen_on_arrival"), F.when(chosen, F.col("_smallest")).alias("displaces_key")
    )


def start_arrivals(listing_stream: DataFrame, out_path: str, checkpoint: str, trigger_once=True):
    """Append arrival decisions to a Parquet table at `out_path`."""

    def run(batch: DataFrame, epoch: int) -> None:
        decided = None
        if path_exists(out_path):
            decided = batch.sparkSession.read.schema(f"{ARRIVAL_SCHEMA}, epoch long").parquet(out_path).where(F.col("epoch") < epoch)
        epoch_write(arrivals(batch, decided), out_path, epoch)

    w = listing_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if trigger_once else w).start()
