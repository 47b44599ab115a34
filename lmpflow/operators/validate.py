"""Row validation shared by the feed transforms.

Each raw report row gets a parsed day, a parsed hour-ending number and, when it
cannot be used, the first reason it fails. Reasons are checked in a fixed
order so that a row always carries the same one:

    null_date, bad_date, null_hour, bad_hour, null_flag, bad_flag,
    null_node, null_price, nan_price

`bad_*` rows are rejected (the text is present but malformed) and belong in a
quarantine table; the others are dropped quietly, as missing values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmpflow.functions.clock import hour_ending_number, report_date

REJECT_REASONS = ("bad_date", "bad_hour", "bad_flag")

# Report column holding the node (or product) and the price, per feed.
NODE_COLUMN = {"dam": "SettlementPoint", "rtm": "SettlementPointName", "as": "AncillaryType"}
PRICE_COLUMN = {"dam": "SettlementPointPrice", "rtm": "SettlementPointPrice", "as": "MCPC"}
HOUR_COLUMN = {"dam": "HourEnding", "rtm": "DeliveryHour", "as": "HourEnding"}


def hour_number(feed: str) -> Column:
    """Hour ending 1..24 of a row as an integer (not range-checked)."""
    if feed == "rtm":
        return F.col("DeliveryHour").cast("int")
    return hour_ending_number("HourEnding")


def reason(feed: str, day: Column, hour: Column) -> Column:
    """First failing check of a raw row, or null for a usable row."""
    price = F.col(PRICE_COLUMN[feed])
    return (
        F.when(F.col("DeliveryDate").isNull(), "null_date")
        .when(day.isNull(), "bad_date")
        .when(F.col(HOUR_COLUMN[feed]).isNull(), "null_hour")
        .when(hour.isNull() | (hour < 1) | (hour > 24), "bad_hour")
        .when(F.col("DSTFlag").isNull(), "null_flag")
        .when(~F.col("DSTFlag").isin("N", "Y"), "bad_flag")
        .when(F.col(NODE_COLUMN[feed]).isNull(), "null_node")
        .when(price.isNull(), "null_price")
        .when(F.isnan(price), "nan_price")
    )


def with_checks(raw: DataFrame, feed: str) -> DataFrame:
    """Add `_day` (DATE), `_hour` (INT 1..24 when valid) and `_reason` to raw rows."""
    return (
        raw.withColumn("_day", report_date("DeliveryDate"))
        .withColumn("_hour", hour_number(feed))
        .withColumn("_reason", reason(feed, F.col("_day"), F.col("_hour")))
    )


def key_fields_ok() -> Column:
    """Date, hour and flag present and parsable: the row can be placed in time."""
    # Asked of the parsed fields, for a test of `_reason` would parse the date once for each check.
    return F.col("_day").isNotNull() & F.coalesce(F.col("_hour").between(1, 24), F.lit(False)) & F.coalesce(F.col("DSTFlag").isin("N", "Y"), F.lit(False))


def row_validation(raw: DataFrame, feed: str) -> DataFrame:
    """Every row of one raw table that a feed transform drops or rejects.

    Columns: feed, file_key, line_no, reason, rejected.
    """
    return (
        with_checks(raw, feed)
        .where(F.col("_reason").isNotNull())
        .select(
            F.lit(feed).alias("feed"),
            "file_key",
            "line_no",
            F.col("_reason").alias("reason"),
            F.col("_reason").isin(*REJECT_REASONS).alias("rejected"),
        )
    )


def quarantine(raw: DataFrame, feed: str) -> DataFrame:
    """Rows whose present date, hour or flag does not parse, with the reason.

    This is the reject table each feed transform writes beside its output.
    """
    return (
        with_checks(raw, feed)
        .where(F.col("_reason").isin(*REJECT_REASONS))
        .drop("_day", "_hour")
        .withColumnRenamed("_reason", "reason")
    )
