"""What prices are worth: storage gains and the risk against a hub.

Both start from one price per node and hour. After that a node holds at most 25
hours a day, so that a hub with a large share of all rows is no hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmpflow.functions.prices import exact_mean
from lmpflow.plans.analytics import latest_candidates
from lmpflow.plans.feeds import dam_daily
from lmpflow.sources.tables import raw_table, read_table

SYSTEM_HUB = "HB_SYSAVG"


def hourly_means(daily: DataFrame) -> DataFrame:
    """One day-ahead price per node and hour, repeated rows counted each time."""
    return daily.groupBy("node", "date", "repeated_hour_flag").agg(exact_mean(F.col("dam")).alias("price"))


def battery_arbitrage(hourly: DataFrame) -> DataFrame:
    """Per node and day the best gain from buying in one hour and selling in a later one.

    `hourly` has `node, date, repeated_hour_flag, price`, one row per hour. For
    each hour the cheapest earlier one is a running minimum, so no hours are
    paired. Days with a single priced hour give no row.
    """
    earlier = Window.partitionBy("node", "day").orderBy("date", "repeated_hour_flag").rowsBetween(Window.unboundedPreceding, -1)
    bought = hourly.withColumn("day", F.to_date("date")).withColumn("buy", F.min("price").over(earlier))
    trade = F.struct((F.col("price") - F.col("buy")).alias("gain"), F.col("buy").alias("buy_price"), F.col("price").alias("sell_price"))
    best = bought.where(F.col("buy").isNotNull()).groupBy("node", "day").agg(F.max(trade).alias("best"))
    return best.select("node", "day", "best.buy_price", "best.sell_price", "best.gain")


def hub_basis_risk(latest: DataFrame, hub: str = SYSTEM_HUB) -> DataFrame:
    """Per node and month, how its day-ahead price departs from the hub's.

    `latest` has `node, date, repeated_hour_flag, price`, one row per hour. Only
    hours that both have a price count. `mean_basis` is the mean of node less
    hub price, `basis_stddev` its sample standard deviation (null for one hour),
    `hedge_ratio` the slope of the node price on the hub price (null if the hub
    price never changes).
    """
    hub_prices = latest.where(F.col("node") == hub).select("date", "repeated_hour_flag", F.col("price").alias("hub_price"))
    both = latest.where(F.col("node") != hub).join(hub_prices, ["date", "repeated_hour_flag"])
    basis = F.col("price") - F.col("hub_price")
    return both.groupBy("node", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("*").alias("hours"),
        F.avg(basis).alias("mean_basis"),
        # One hour has no deviation; Spark would give NaN in its older mode.
        F.when(F.count("*") > 1, F.stddev_samp(basis)).alias("basis_stddev"),
        F.when(F.min("hub_price") < F.max("hub_price"), F.regr_slope("price", "hub_price")).alias("hedge_ratio"),
    )


def run_battery_arbitrage(spark: SparkSession, root: str) -> DataFrame:
    daily = dam_daily(read_table(spark, root, "report_files"), raw_table(spark, root, "dam"))
    return battery_arbitrage(hourly_means(daily))


def run_hub_basis_risk(spark: SparkSession, root: str, hub: str = SYSTEM_HUB) -> DataFrame:
    """The risk from the latest reported prices, node names without trailing spaces."""
    raw = raw_table(spark, root, "dam").withColumn("SettlementPoint", F.rtrim("SettlementPoint"))
    return hub_basis_risk(latest_candidates(raw, read_table(spark, root, "report_files")), hub)
