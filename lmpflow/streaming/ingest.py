"""Incremental ingest: new report files arrive as a stream of listing rows.

Each micro-batch:

1. records its listing rows as the batch's own partition of the `seen` table
   (a replayed batch overwrites its partition, so nothing is listed twice);
2. finds the feeds and delivery days of its new files;
3. chooses, among every file seen so far, the smallest key of each touched
   feed and day, and recomputes those days from the chosen files only;
   A real-time file can hold late rows of another day, so an hour's mean is
   taken over the chosen files of all batches so far, and replaces the mean
   that an earlier batch took over fewer of them;
4. merges the recomputed rows into the published monthly files of the
   touched keys (distinct rows, revisions kept) and records the keys;
5. appends the chosen files with their valid row counts to the ingest log.

The stream checkpoint records which listing files were consumed; the merge is
idempotent, so a batch repeated after a failure adds nothing. With
`availableNow` the query processes everything that has arrived and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmpflow.operators.choice import chosen_files, dated_files
from lmpflow.operators.feeds import as_hourly, dam_hourly, rtm_hourly
from lmpflow.operators.merge import PUBLISHED_COLUMNS, SERIES_COLUMNS, series_rows
from lmpflow.operators.reshape import as_curves_long
from lmpflow.operators.validate import with_checks
from lmpflow.plans.publish import publish
from lmpflow.schemas import LISTING
from lmpflow.session import settled
from lmpflow.sinks.keyed_files import finish_writes
from lmpflow.sinks.landing import land_raw, read_landed, rows_of_files
from lmpflow.sources.objects import path_exists
from lmpflow.sources.published import scan_published_rows


def new_series_rows(rows: dict[str, DataFrame]) -> DataFrame:
    """Series rows of every feed from the raw rows of the chosen files."""
    dam = series_rows(dam_hourly(rows["dam"]), "dam", "node", "dam")
    rtm = series_rows(rtm_hourly(rows["rtm"]), "rtm", "node", "rtm")
    wide = as_hourly(rows["as"], scope=["delivery_day"])
    as_ = series_rows(as_curves_long(wide), F.col("curve"), "hub", "price")
    return dam.unionByName(rtm).unionByName(as_)


def ingest_entries(chosen: DataFrame, rows: dict[str, DataFrame], run_id: int) -> DataFrame:
    """Ingest-log rows for chosen files: feed, delivery day, key, source time,
    publish time, run id and the count of valid raw rows."""
    counts = None
    for feed, raw in rows.items():
        c = with_checks(raw, feed).where(F.col("_reason").isNull()).groupBy("file_key").agg(
            F.count("*").alias("row_count")
        )
        counts = c if counts is None else counts.unionByName(c)
    return chosen.join(counts, "file_key", "left").select(
        "feed",
        "delivery_day",
        "file_key",
        F.col("modified_at").alias("source_modified_at"),
        F.current_timestamp().alias("published_at"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
    )


def land_feeds(raws: dict[str, DataFrame], state_root: str) -> dict[str, DataFrame]:
    """Land each feed's raw rows partitioned by month (once per ingest)."""
    landed = {}
    for feed, raw in raws.items():
        path = f"{state_root}/landed/{feed}"
        land_raw(raw, path)
        landed[feed] = read_landed(raw.sparkSession, path, raw.schema)
    return landed


def earlier_rtm_rows(
    spark: SparkSession, landed: DataFrame, new: DataFrame, chosen: DataFrame, epoch: int, state_root: str
) -> DataFrame:
    """Real-time rows that chosen files of earlier batches hold for the days of `new`.

    The days found in each batch's files are recorded, so that only files that
    share a day with the new ones are read again.
    """
    path = f"{state_root}/rtm_file_days"
    found = with_checks(new, "rtm").where(F.col("_day").isNotNull()).select("file_key", "_day").distinct()
    found.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
    held = spark.read.schema("file_key string, _day date, epoch int").parquet(path)
    days = held.where(F.col("epoch") == epoch).select("_day").distinct()
    files = held.where(F.col("epoch") < epoch).join(days, "_day", "left_semi").select("file_key").distinct()
    rows = rows_of_files(landed, settled(chosen.join(files, "file_key", "left_semi"), "earlier-files"))
    return with_checks(rows, "rtm").join(days, "_day", "left_semi").select(*new.columns)


def without_partial_means(
    spark: SparkSession, published: DataFrame, new: DataFrame, earlier: DataFrame, epoch: int, state_root: str
) -> DataFrame:
    """`published` less the means that earlier batches added and `new` replaces.

    Rows that this ingest added are recorded before the batch publishes, and a
    repeated batch keeps its first record. Prices published before the ingest
    thus stay, as revisions do.
    """
    path = f"{state_root}/added"
    rows = [F.col(c) for c in SERIES_COLUMNS]
    if not path_exists(f"{path}/epoch={epoch}/_SUCCESS"):
        new.select(*rows).subtract(published.select(*rows)).write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
    added = spark.read.schema(new.select(*rows).schema).parquet(path).select(*rows)
    before = series_rows(rtm_hourly(earlier), "rtm", "node", "rtm").select(*rows)
    stale = before.intersect(added).subtract(new.select(*rows))
    return published.join(settled(stale, "partial-means"), SERIES_COLUMNS, "left_anti")


def ingest_batch(
    spark: SparkSession,
    batch: DataFrame,
    epoch: int,
    raws: dict[str, DataFrame],
    published_root: str,
    state_root: str,
) -> None:
    """Process one micro-batch of newly listed files (see module docstring).

    `raws` are the feeds' raw rows landed by `land_feeds`; the chosen files'
    rows are read once per batch and kept as the batch's own table.
    """
    seen_path = f"{state_root}/seen"
    batch.select("file_key", "size_bytes", "modified_at").withColumn("epoch", F.lit(epoch)).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(seen_path)
    seen = spark.read.parquet(seen_path).select("file_key", "size_bytes", "modified_at").distinct()
    touched_days = dated_files(spark.read.parquet(seen_path).where(F.col("epoch") == epoch)).select(
        "feed", "delivery_day"
    ).distinct()
    chosen = chosen_files(seen).join(touched_days, ["feed", "delivery_day"], "left_semi")
    chosen_path = f"{state_root}/chosen/epoch={epoch}"
    chosen.write.mode("overwrite").parquet(chosen_path)
    chosen = spark.read.parquet(chosen_path)
    rows = {}
    for feed, landed in raws.items():
        path = f"{state_root}/rows/epoch={epoch}/{feed}"
        rows_of_files(landed, chosen.where(F.col("feed") == feed)).write.mode("overwrite").parquet(path)
        rows[feed] = spark.read.parquet(path)
    everything = chosen_files(seen, "rtm")
    earlier = settled(earlier_rtm_rows(spark, raws["rtm"], rows["rtm"], everything, epoch, state_root), "earlier-rows")
    others = earlier.join(chosen.select("file_key"), "file_key", "left_anti")
    new = settled(new_series_rows({**rows, "rtm": rows["rtm"].unionByName(others)}), "new-series")
    finish_writes(spark, published_root)
    published = settled(scan_published_rows(new.select("output_key").distinct(), published_root), "published-before")
    existing = without_partial_means(spark, published, new, earlier, epoch, state_root)
    merged = publish(spark, new, published_root, existing=existing)
    merged.select("output_key").distinct().write.mode("overwrite").parquet(f"{state_root}/touched/epoch={epoch}")
    ingest_entries(chosen, rows, epoch).write.mode("overwrite").parquet(f"{state_root}/ingest_log/epoch={epoch}")


def listing_drops(spark: SparkSession, arrivals_path: str, files_per_batch: int = 1) -> DataFrame:
    """A listing stream from Parquet files of listing rows dropped in a folder
    (for listings exported by another system)."""
    return spark.readStream.schema(LISTING).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals_path)


def start_ingest(
    spark: SparkSession,
    arrivals: DataFrame,
    raws: dict[str, DataFrame],
    published_root: str,
    state_root: str,
    checkpoint: str,
    after_batch: Callable[[int], None] | None = None,
):
    """Start the ingest over a listing stream (file_key, size_bytes,
    modified_at) and return the running query. It processes what has arrived
    and stops.

    The stream can be `lmpflow.sources.listing.listing_stream` over the report
    bucket itself, or `listing_drops` over exported listing files. `raws` are
    the feeds' raw rows as landed by `land_feeds`.
    `after_batch(epoch)` is called after a batch's work, before its commit.
    """

    def run(batch: DataFrame, epoch: int) -> None:
        ingest_batch(spark, batch, epoch, raws, published_root, state_root)
        if after_batch is not None:
            after_batch(epoch)

    return (
        arrivals.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def touched_rows(spark: SparkSession, published_root: str, state_root: str) -> DataFrame:
    """Every row of every published key the ingest has touched so far."""
    keys = spark.read.parquet(f"{state_root}/touched").select("output_key").distinct()
    return scan_published_rows(keys, published_root).select(*PUBLISHED_COLUMNS)


def ingest_log(spark: SparkSession, state_root: str) -> DataFrame:
    """The provenance rows appended by the ingest."""
    return spark.read.parquet(f"{state_root}/ingest_log")
