"""Feed jobs over whole tables and per delivery day.

The batch forms (`*_hourly`) transform every raw row of a feed at once. The
daily forms choose one file per delivery day from the listing first and read
only the chosen files' rows; a range of days is one plan, never a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmpflow.operators.choice import chosen_files, rows_of_chosen
from lmpflow.operators.feeds import as_hourly, dam_hourly, rtm_hourly
from lmpflow.operators.reshape import as_curves_long
from lmpflow.schemas import RTM_REPORT_COLUMNS
from lmpflow.sources.tables import raw_table, read_table


def dam_daily(listing: DataFrame, dam_raw: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Rows of each day's chosen DAM file as hourly prices, with delivery_day."""
    chosen = chosen_files(listing, "dam", first_day, last_day)
    return dam_hourly(rows_of_chosen(dam_raw, chosen), keep=["delivery_day"])


def as_daily(listing: DataFrame, as_raw: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Each day's chosen AS file pivoted to complete hours, judged per file."""
    chosen = chosen_files(listing, "as", first_day, last_day)
    return as_hourly(rows_of_chosen(as_raw, chosen), scope=["delivery_day"])


def rtm_daily(listing: DataFrame, rtm_raw: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Raw interval rows of each day's chosen RTM file, untransformed."""
    chosen = chosen_files(listing, "rtm", first_day, last_day)
    return rows_of_chosen(rtm_raw, chosen).select(
        "delivery_day", "file_key", "line_no", *RTM_REPORT_COLUMNS
    )


def rtm_chosen_hourly(listing: DataFrame, rtm_raw: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Hourly means over all rows of the chosen RTM files of the range together."""
    return rtm_hourly(rtm_daily(listing, rtm_raw, first_day, last_day))


# Jobs over a folder of tables -------------------------------------------------


def run_dam_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Every raw day-ahead row as an hourly price."""
    return dam_hourly(raw_table(spark, root, "dam"))


def run_rtm_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Every raw real-time row averaged to hourly prices."""
    return rtm_hourly(raw_table(spark, root, "rtm"))


def run_as_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Every raw ancillary-service row pivoted to complete hours per day."""
    return as_hourly(raw_table(spark, root, "as"))


def run_as_curves_long(spark: SparkSession, root: str) -> DataFrame:
    """The hourly AS table as long rows per hub and curve."""
    return as_curves_long(as_hourly(raw_table(spark, root, "as")))


def run_dam_daily(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    return dam_daily(read_table(spark, root, "report_files"), raw_table(spark, root, "dam"), first_day, last_day)


def run_as_daily(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    return as_daily(read_table(spark, root, "report_files"), raw_table(spark, root, "as"), first_day, last_day)


def run_rtm_daily(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    return rtm_daily(read_table(spark, root, "report_files"), raw_table(spark, root, "rtm"), first_day, last_day)


def stack_raw_feeds(dam_raw: DataFrame, as_raw: DataFrame, rtm_raw: DataFrame) -> DataFrame:
    """One landing table of all raw rows, columns matched by name, absent ones null."""
    tagged = [
        raw.select(F.lit(feed).alias("feed"), "*")
        for feed, raw in (("dam", dam_raw), ("as", as_raw), ("rtm", rtm_raw))
    ]
    out = tagged[0].unionByName(tagged[1], allowMissingColumns=True).unionByName(
        tagged[2], allowMissingColumns=True
    )
    return out.select(
        "feed", "file_key", "line_no", "DeliveryDate", "HourEnding", "DeliveryHour", "DeliveryInterval",
        "SettlementPoint", "SettlementPointName", "AncillaryType", "SettlementPointPrice", "MCPC", "DSTFlag",
    )


def run_stack_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    return stack_raw_feeds(raw_table(spark, root, "dam"), raw_table(spark, root, "as"), raw_table(spark, root, "rtm"))
