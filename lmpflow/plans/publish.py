"""Monthly publishing: merge new hourly rows into the published series.

A publish run computes the new hourly rows of a feed, keys them by series
file, reads the existing rows of only the touched keys, merges them (distinct
rows, revisions kept beside old prices, numbered in series order), keeps the
merged rows as a Parquet table under the shared work folder and writes one
gzip CSV per touched key. Untouched files are never opened or rewritten, and
running the same publish again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmpflow.operators.merge import PUBLISHED_COLUMNS, merge_series, series_rows
from lmpflow.operators.reshape import as_curves_long
from lmpflow.plans.feeds import as_daily, dam_daily, rtm_daily
from lmpflow.operators.feeds import rtm_hourly
from lmpflow.session import work_dir
from lmpflow.sinks.keyed_files import finish_writes, write_keyed_csv
from lmpflow.sources.published import scan_published_rows
from lmpflow.sources.tables import raw_table, read_table


def _month_range(months):
    """(first_day, last_day) covering a list of `YYYY-MM` months, or (None, None)."""
    if not months:
        return None, None
    ms = sorted(months)
    first = ms[0] + "-01"
    y, m = (int(x) for x in ms[-1].split("-"))
    y2, m2 = (y + 1, 1) if m == 12 else (y, m + 1)
    import datetime as dt

    last = (dt.date(y2, m2, 1) - dt.timedelta(days=1)).isoformat()
    return first, last


def _in_months(df: DataFrame, months) -> DataFrame:
    if not months:
        return df
    return df.where(F.date_format("delivery_day", "yyyy-MM").isin(list(months)))


def dam_new_rows(listing: DataFrame, dam_raw: DataFrame, months=None, first_day=None, last_day=None) -> DataFrame:
    """Day-ahead rows of the chosen files as series rows."""
    if months:
        first_day, last_day = _month_range(months)
    daily = _in_months(dam_daily(listing, dam_raw, first_day, last_day), months)
    return series_rows(daily, "dam", "node", "dam")


def rtm_new_rows(listing: DataFrame, rtm_raw: DataFrame, months=None, first_day=None, last_day=None) -> DataFrame:
    """Hourly means over all chosen real-time rows of the range, as series rows."""
    if months:
        first_day, last_day = _month_range(months)
    raw = _in_months(rtm_daily(listing, rtm_raw, first_day, last_day), months)
    return series_rows(rtm_hourly(raw), "rtm", "node", "rtm")


def as_new_rows(listing: DataFrame, as_raw: DataFrame, months=None, first_day=None, last_day=None) -> DataFrame:
    """Ancillary-service curves of the chosen files, copied to the five hubs."""
    if months:
        first_day, last_day = _month_range(months)
    wide = _in_months(as_daily(listing, as_raw, first_day, last_day), months)
    long = as_curves_long(wide)
    return series_rows(long, F.col("curve"), "hub", "price")


def new_rows(listing, raw, feed: str, months=None, first_day=None, last_day=None) -> DataFrame:
    build = {"dam": dam_new_rows, "rtm": rtm_new_rows, "as": as_new_rows}[feed]
    return build(listing, raw, months, first_day, last_day)


def merged_state(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of every touched key after the merge."""
    return merge_series(existing, new)


def publish(spark: SparkSession, new: DataFrame, root: str | None, existing: DataFrame | None = None) -> DataFrame:
    """Merge `new` series rows into the files under `root` and return every row
    of every touched key (output_key, line_no, date, price, repeated_hour_flag).

    `existing` overrides the published state (by default the touched keys'
    files under `root` are read). With `root=None` nothing is written.

    The new rows are written once to the shared work folder and read back, so
    the report scan behind them runs once although the touched-key list, the
    existing-row filter and the merge all use them, and a lost executor
    recomputes from that table rather than from the raw reports.
    """
    staged_new = work_dir(spark, "new-rows")
    new.write.mode("overwrite").parquet(staged_new)
    new = spark.read.parquet(staged_new)
    if existing is None:
        if root is None:
            raise ValueError("either a published root or the existing rows are needed")
        # What is read must hold all that earlier runs committed.
        finish_writes(spark, root)
        touched_keys = new.select("output_key").distinct()
        existing = scan_published_rows(touched_keys, root)
    merged = merged_state(new, existing)
    store = work_dir(spark, "merged")
    merged.write.mode("overwrite").parquet(store)
    stored = spark.read.parquet(store).select(*PUBLISHED_COLUMNS)
    if root is not None:
        write_keyed_csv(stored, root, order_by=["line_no"], layout="published")
    return stored


# Jobs over a folder of tables -------------------------------------------------


def _publish_feed(spark: SparkSession, root: str, feed: str, months=None, first_day=None, last_day=None, out_root=None):
    listing = read_table(spark, root, "report_files")
    new = new_rows(listing, raw_table(spark, root, feed), feed, months, first_day, last_day)
    existing = read_table(spark, root, "published_rows")
    target = out_root or work_dir(spark, f"{feed}-published")
    return publish(spark, new, target, existing=existing)


def run_dam_monthly(spark: SparkSession, root: str, months=None, out_root=None) -> DataFrame:
    """Publish day-ahead series per node and month, merged with published_rows."""
    return _publish_feed(spark, root, "dam", months, out_root=out_root)


def run_as_monthly(spark: SparkSession, root: str, months=None, out_root=None) -> DataFrame:
    """Publish the four AS curves for the five hubs, merged with published_rows."""
    return _publish_feed(spark, root, "as", months, out_root=out_root)


def run_rtm_monthly(spark: SparkSession, root: str, months=None, out_root=None) -> DataFrame:
    """Publish hourly real-time means per node and month, merged with published_rows."""
    return _publish_feed(spark, root, "rtm", months, out_root=out_root)


def run_backfill_range(
    spark: SparkSession, root: str, feed: str = "dam", first_day=None, last_day=None, out_root=None
) -> DataFrame:
    """Recompute one feed over a range of delivery days in one plan and merge it."""
    return _publish_feed(spark, root, feed, None, first_day, last_day, out_root=out_root)
