"""Real-time prices a day ahead, from day-ahead prices and what set them apart.

Real-time prices lie about the day-ahead price of the same hour. How far off they
lie on average, for a clock hour and for a settlement point, is learned from sums
over the days before the forecast period.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmpflow.functions.prices import MICROS, micro_units
from lmpflow.plans.feeds import dam_daily, rtm_chosen_hourly
from lmpflow.plans.valuation import hourly_means
from lmpflow.session import settled
from lmpflow.sources.tables import raw_table, read_table

TEST_SHARE = 0.1
#: A single difference counts at most this much, in $/MWh, or spikes would rule the means.
MOST_DIFFERENCE = 25.0
#: So many hours without a difference are added to each point's own.
CALM_HOURS = 48


def rtm_price_forecast(rtm: DataFrame, dam: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Forecasts for the latest `test_share` of days, beside the actual prices.

    `rtm` has `node, date, repeated_hour_flag, rtm` and `dam` the same with
    `price`, one row per hour. `previous` is the price at the same clock hour one
    day earlier. Without a day-ahead price the forecast is `previous`, without
    that the usual price of the clock hour. Only real-time prices of earlier days
    are used. All sums are of whole numbers, so the order of rows changes nothing.
    """
    # One row for each calendar day.
    days = sorted(row.day for row in rtm.select(F.to_date("date").alias("day")).distinct().collect())
    if not days:
        first = F.lit(None).cast("date")
    else:
        first = F.lit(days[-math.ceil(test_share * len(days))])
    hours = rtm.join(dam, ["node", "date", "repeated_hour_flag"], "left").withColumn("hour", F.hour("date"))
    limit = F.lit(MOST_DIFFERENCE)
    difference = F.greatest(-limit, F.least(limit, F.col("rtm") - F.col("price")))
    sums = settled(hours.where(F.to_date("date") < first).groupBy("node", "hour").agg(
        F.sum(micro_units(difference)).alias("off"), F.count(difference).alias("n"),
        F.sum(micro_units(F.greatest(-limit * 10, F.least(limit * 10, F.col("rtm"))))).alias("price_sum"), F.count("*").alias("prices"),
    ), "forecast-sums")
    by_hour = sums.groupBy("hour").agg(
        (F.sum("off") / F.sum("n")).alias("hour_off"), (F.sum("price_sum") / F.sum("prices") / MICROS).alias("usual")
    )
    # 24 rows.
    by_node = sums.join(F.broadcast(by_hour), "hour").groupBy("node").agg(
        (F.sum((F.col("off") - F.round(F.coalesce("hour_off", F.lit(0.0)) * F.col("n"))).cast("long")) / (F.sum("n") + CALM_HOURS)).alias("node_off")
    )
    day_before = rtm.where("repeated_hour_flag = 0").select("node", (F.col("date") + F.expr("interval 1 day")).alias("date"), F.col("rtm").alias("previous"))
    asked = hours.where(F.to_date("date") >= first).join(day_before, ["node", "date"], "left")
    asked = asked.join(F.broadcast(by_hour), "hour", "left").join(by_node, "node", "left")
    offset = (F.coalesce("hour_off", F.lit(0.0)) + F.coalesce("node_off", F.lit(0.0))) / MICROS
    return asked.select(
        "node", "date", "repeated_hour_flag", F.col("rtm").alias("actual"), "previous",
        F.coalesce(F.col("price") + offset, "previous", "usual", F.lit(0.0)).alias("forecast"),
    )


def run_rtm_price_forecast(spark: SparkSession, root: str, test_share: float = TEST_SHARE) -> DataFrame:
    listing = read_table(spark, root, "report_files")
    rtm = settled(rtm_chosen_hourly(listing, raw_table(spark, root, "rtm")), "rtm-hours")
    return rtm_price_forecast(rtm, hourly_means(dam_daily(listing, raw_table(spark, root, "dam"))), test_share)
