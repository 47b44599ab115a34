"""File choice: which report file feeds each delivery day.

The listing is turned into a manifest with feed, file date, delivery day and
readability. Per feed and delivery day the chosen file is the smallest key in
binary order; later files of that day (reposts, revisions) are ignored by the
daily jobs. Choice happens on the listing, before any report content is read,
so only the chosen files are ever scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lmpflow.functions.keys import delivery_day, feed_of, file_date, is_readable
from lmpflow.session import settled


def manifest(listing: DataFrame, day_offset: int = 1) -> DataFrame:
    """One row per listed key: file_key, feed, file_date, delivery_day,
    readable, size_bytes, modified_at, chosen.

    `listing` needs file_key, size_bytes and modified_at. Keys without a valid
    date have a null delivery day and are never chosen.
    """
    # Keys without a day are never chosen and need no common group.
    undated = F.when(F.col("delivery_day").isNull(), F.col("file_key"))
    w = Window.partitionBy("feed", "delivery_day", undated)
    return (
        listing.select(
            "file_key",
            feed_of("file_key").alias("feed"),
            file_date("file_key").alias("file_date"),
            delivery_day("file_key", day_offset).alias("delivery_day"),
            is_readable("file_key").alias("readable"),
            "size_bytes",
            "modified_at",
        )
        .withColumn(
            "chosen",
            F.col("delivery_day").isNotNull() & (F.col("file_key") == F.min("file_key").over(w)),
        )
    )


def dated_files(listing: DataFrame, feed: str | None = None, day_offset: int = 1) -> DataFrame:
    """Keys of the three feeds that carry a delivery day: file_key, feed,
    delivery_day, modified_at. Optionally one feed only."""
    out = listing.select(
        "file_key",
        feed_of("file_key").alias("feed"),
        delivery_day("file_key", day_offset).alias("delivery_day"),
        "modified_at",
    ).where(F.col("feed").isNotNull() & F.col("delivery_day").isNotNull())
    if feed is not None:
        out = out.where(F.col("feed") == feed)
    return out


def chosen_files(
    listing: DataFrame,
    feed: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """The first file of each feed and delivery day: feed, delivery_day,
    file_key, modified_at.

    An aggregate (`min_by`) rather than a window, so each day collapses
    map-side before the shuffle. The day range filter is applied before the
    aggregate and so prunes the listing early.
    """
    files = dated_files(listing, feed)
    if first_day is not None:
        files = files.where(F.col("delivery_day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        files = files.where(F.col("delivery_day") <= F.lit(last_day).cast("date"))
    return files.groupBy("feed", "delivery_day").agg(
        F.min("file_key").alias("file_key"),
        F.min_by("modified_at", "file_key").alias("modified_at"),
    )


def rows_of_chosen(raw: DataFrame, chosen: DataFrame) -> DataFrame:
    """Raw rows of the chosen files only, each with its file's delivery_day.

    The chosen files are written first, one row per feed and day, however long
    the listing. The planner thus knows their size and broadcasts them if they
    are under the threshold, without a shuffle of the raw rows.
    """
    return raw.join(settled(chosen.select("file_key", "delivery_day"), "chosen-files"), "file_key", "inner")
