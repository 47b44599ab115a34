"""The hourly history of all markets side by side, for models and backtests.

Every settlement point has a row for each clock hour from its first to its last
price. Values that a series lacks between two prices are put in on a straight
line and named, so that a model can leave them out.

Prices are reduced to one per hour first. After that a settlement point holds at
most the hours of the calendar, however often its rows are repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmpflow.functions.clock import clock_hour
from lmpflow.operators.feeds import as_hourly, rtm_hourly
from lmpflow.plans.analytics import latest_candidates
from lmpflow.schemas import AS_CURVES
from lmpflow.session import settled
from lmpflow.sources.tables import raw_table, read_table

HOUR = ["date", "repeated_hour_flag"]


def _calendar(*hourly: DataFrame) -> DataFrame:
    """Every clock hour of the days between the first and the last row: `hour`, its
    number, with `date` and `repeated_hour_flag`."""
    dates = reduce(DataFrame.union, [rows.select(F.to_date("date").alias("day")) for rows in hourly])
    ends = dates.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # The day before has the first hour, for numbers count standard time.
    days = ends.select(F.explode(F.sequence(F.unix_date("first") - 1, F.unix_date("last"))).alias("day"))
    hours = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("place")).select((F.col("day").cast("long") * 24 + F.col("place")).alias("hour"))
    return settled(hours.select("hour", clock_hour(F.col("hour")).alias("clock")).select("hour", "clock.*"), "calendar")


def without_gaps(prices: DataFrame, columns: list[str]) -> DataFrame:
    """Every hour from a node's first to its last, with missing values filled.

    `prices` has `node`, `hour` (a number) and `columns`, one row per hour. Adds
    `filled`, the names of the columns that were filled in the row. Before a
    column's first value and after its last it stays null.
    """
    ahead, back = (Window.partitionBy("node").orderBy(order) for order in (F.asc("hour"), F.desc("hour")))
    known = prices.withColumn("known", F.col("hour")).withColumn("next", F.lead("hour").over(ahead))
    hours = known.withColumn("hour", F.explode(F.sequence("known", F.coalesce(F.col("next") - 1, "known"))))
    hours = hours.select("node", "hour", *[F.when(F.col("hour") == F.col("known"), F.col(c)).alias(c) for c in columns])
    # Looking back along the descending order finds the next value in one pass.
    points = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("hour").alias("at"), F.col(c).alias("value"))) for c in columns}
    hours = hours.select(
        "*", *[F.last(p, True).over(ahead).alias(f"{c}_before") for c, p in points.items()], *[F.last(p, True).over(back).alias(f"{c}_after") for c, p in points.items()]
    )

    def on_line(c: str):
        before, after = F.col(f"{c}_before"), F.col(f"{c}_after")
        share = F.try_divide(F.col("hour") - before["at"], after["at"] - before["at"])
        return F.coalesce(F.col(c), before["value"] + (after["value"] - before["value"]) * share)

    was_filled = [F.when(F.col(c).isNull() & F.col(f"{c}_before").isNotNull() & F.col(f"{c}_after").isNotNull(), F.lit(c)) for c in columns]
    return hours.select("node", "hour", *[on_line(c).alias(c) for c in columns], F.array_compact(F.array(*was_filled)).alias("filled"))


def market_history(dam: DataFrame, rtm: DataFrame, services: DataFrame) -> DataFrame:
    """Day-ahead, real-time and ancillary-service prices per node and clock hour.

    `dam` and `rtm` have `node, date, repeated_hour_flag` and a column of their
    name, one row per hour; `services` has the four curves per hour, which hold
    for every node. Rows at times that are no clock hour are left out.
    """
    dam, rtm, services = (settled(rows, "hours") for rows in (dam, rtm, services))
    # Looked up in a calendar, for working out the clock changes takes long for each price.
    calendar = _calendar(dam, rtm, services)
    none = F.lit(None).cast("double")
    prices = dam.select("node", *HOUR, "dam", none.alias("rtm")).union(rtm.select("node", *HOUR, none.alias("dam"), "rtm"))
    both = prices.join(calendar, HOUR).groupBy("node", "hour").agg(F.max("dam").alias("dam"), F.max("rtm").alias("rtm"))
    nodes = without_gaps(both, ["dam", "rtm"])
    # One series for the whole market: a row per hour of the calendar.
    market = without_gaps(services.join(calendar, HOUR).drop(*HOUR).withColumn("node", F.lit("")), AS_CURVES)
    market = market.drop("node").withColumnRenamed("filled", "services_filled")
    market = settled(calendar.join(market, "hour", "left"), "service-hours")
    return nodes.join(market, "hour").select(
        "node", *HOUR, "dam", "rtm", *AS_CURVES,
        F.concat("filled", F.coalesce("services_filled", F.array().cast("array<string>"))).alias("filled"),
    )


def run_gapless_market_history(spark: SparkSession, root: str) -> DataFrame:
    """The history from all reports, node names without trailing spaces."""
    dam_raw = raw_table(spark, root, "dam").withColumn("SettlementPoint", F.rtrim("SettlementPoint"))
    rtm_raw = raw_table(spark, root, "rtm").withColumn("SettlementPointName", F.rtrim("SettlementPointName"))
    latest = latest_candidates(dam_raw, read_table(spark, root, "report_files"))
    return market_history(latest.withColumnRenamed("price", "dam"), rtm_hourly(rtm_raw), as_hourly(raw_table(spark, root, "as")))
