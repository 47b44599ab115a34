"""Jobs over the published series: key parsing, re-sorting, duplicate counts,
drift against the reports and price revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmpflow.functions.keys import key_part, output_key
from lmpflow.operators.feeds import dam_hourly, rtm_hourly
from lmpflow.operators.merge import resort_series
from lmpflow.plans.feeds import dam_daily
from lmpflow.schemas import AS_CURVES, AS_HUBS
from lmpflow.session import dealt_out
from lmpflow.sources.tables import raw_table, read_table


def parse_output_key(keys: DataFrame) -> DataFrame:
    """Curve, market, node, year, month and file name of each distinct key,
    and whether the key has the published shape."""
    k = keys.select("output_key").distinct()
    parts = F.split("output_key", "/")
    month_text = F.regexp_extract("output_key", r"(\d{2})\.csv\.gz$", 1)
    curve, iso, node, year = (key_part("output_key", i) for i in (2, 3, 4, 5))
    file_name = key_part("output_key", -1)
    expected_name = F.concat(node, F.lit("_"), curve, F.lit("_"), year, month_text, F.lit(".csv.gz"))
    return k.select(
        "output_key",
        curve.alias("curve"),
        iso.alias("iso"),
        node.alias("node"),
        year.try_cast("int").alias("year"),
        F.when(month_text != "", month_text.try_cast("int")).alias("month"),
        file_name.alias("file_name"),
        (
            (F.size(parts) == 6)
            & (key_part("output_key", 1) == "actuals")
            & (month_text != "")
            & (file_name == expected_name)
        ).alias("well_formed"),
    )


def touched_keys(dam_rows: DataFrame, rtm_rows: DataFrame) -> DataFrame:
    """Published keys that hourly DAM and RTM rows would touch, with their row
    counts and time range."""
    keyed = dam_rows.select(output_key("dam", "node").alias("output_key"), F.lit("dam").alias("curve"), "node", "date").unionByName(
        rtm_rows.select(output_key("rtm", "node").alias("output_key"), F.lit("rtm").alias("curve"), "node", "date")
    )
    return keyed.groupBy("output_key", "curve", "node", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("*").alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def published_duplicates(published: DataFrame) -> DataFrame:
    """Whole-row duplicates per published file and hours holding revisions."""
    # A file is a month of hours. With its rows in one place nothing is collected before the shuffle.
    files = dealt_out(published.select("output_key", "date", "price", "repeated_hour_flag"), "output_key")
    per_row = files.groupBy("output_key", "date", "price", "repeated_hour_flag").agg(F.count("*").alias("rows"))
    per_hour = per_row.groupBy("output_key", "date", "repeated_hour_flag").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("distinct_rows"), F.count("price").alias("prices")
    )
    return per_hour.groupBy("output_key").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("duplicates"),
        F.sum((F.col("prices") > 1).cast("long")).alias("revised_hours"),
    )


def _published_dam(published: DataFrame) -> DataFrame:
    return published.where(F.col("output_key").startswith("actuals/dam/"))


def published_drift(daily: DataFrame, published: DataFrame) -> DataFrame:
    """Distinct (key, date, price, flag) found only in the published day-ahead
    files or only in a recomputation from the chosen reports, for the keys
    that are published."""
    cols = ["output_key", "date", "price", "repeated_hour_flag"]
    pub = _published_dam(published).select(*cols).distinct()
    rep = daily.select(
        output_key("dam", "node").alias("output_key"), "date", F.col("dam").alias("price"), "repeated_hour_flag"
    ).join(pub.select("output_key").distinct(), "output_key", "left_semi").distinct()
    both = pub.withColumn("side", F.lit("published_only")).unionByName(rep.withColumn("side", F.lit("reports_only")))
    # Each side holds a row once, so a row seen once is on one side only.
    once = both.groupBy(*cols).agg(F.count("*").alias("sides"), F.min("side").alias("side")).where("sides = 1")
    return once.select("output_key", "date", "repeated_hour_flag", "price", "side")


def price_revisions(daily: DataFrame, published: DataFrame) -> DataFrame:
    """Report prices of an hour that the published files of that hour lack."""
    pub = _published_dam(published).groupBy(
        key_part("output_key", 4).alias("node"), "date", "repeated_hour_flag"
    ).agg(F.array_sort(F.collect_set("price")).alias("published_prices"))
    rep = daily.select("node", "date", "repeated_hour_flag", F.col("dam").alias("report_price")).distinct()
    return (
        rep.join(pub, ["node", "date", "repeated_hour_flag"])
        .where(~F.array_contains("published_prices", F.col("report_price")))
        .select("node", "date", "repeated_hour_flag", "report_price", "published_prices")
    )


def hub_copies_consistency(published: DataFrame) -> DataFrame:
    """Published ancillary-service rows that not all five hubs hold.

    Every AS curve is published as identical copies for the five hubs; a row
    (curve, month, date, flag, price) held by fewer hubs means a copy was
    missed or diverged. Returns curve, year, month, date, repeated_hour_flag,
    price, hubs (how many hold it) and missing_hubs (sorted).
    """
    rows = published.select(
        key_part("output_key", 2).alias("curve"),
        key_part("output_key", 4).alias("hub"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        "date",
        "repeated_hour_flag",
        "price",
    ).where(F.col("curve").isin(*AS_CURVES) & F.col("hub").isin(*AS_HUBS))
    held = rows.groupBy("curve", "year", "month", "date", "repeated_hour_flag", "price").agg(
        F.array_sort(F.collect_set("hub")).alias("_held")
    )
    all_hubs = F.array(*[F.lit(h) for h in sorted(AS_HUBS)])
    return held.where(F.size("_held") < len(AS_HUBS)).select(
        "curve", "year", "month", "date", "repeated_hour_flag", "price",
        F.size("_held").cast("long").alias("hubs"),
        F.array_except(all_hubs, "_held").alias("missing_hubs"),
    )


# Jobs over a folder of tables -------------------------------------------------


def run_parse_output_key(spark: SparkSession, root: str) -> DataFrame:
    return parse_output_key(read_table(spark, root, "published_rows"))


def run_touched_keys(spark: SparkSession, root: str) -> DataFrame:
    return touched_keys(dam_hourly(raw_table(spark, root, "dam")), rtm_hourly(raw_table(spark, root, "rtm")))


def run_resort_published(spark: SparkSession, root: str) -> DataFrame:
    return resort_series(read_table(spark, root, "published_rows"))


def run_published_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return published_duplicates(read_table(spark, root, "published_rows"))


def run_published_drift(spark: SparkSession, root: str) -> DataFrame:
    daily = dam_daily(read_table(spark, root, "report_files"), raw_table(spark, root, "dam"))
    return published_drift(daily, read_table(spark, root, "published_rows"))


def run_hub_copies_consistency(spark: SparkSession, root: str) -> DataFrame:
    return hub_copies_consistency(read_table(spark, root, "published_rows"))


def run_price_revisions(spark: SparkSession, root: str) -> DataFrame:
    daily = dam_daily(read_table(spark, root, "report_files"), raw_table(spark, root, "dam"))
    return price_revisions(daily, read_table(spark, root, "published_rows"))
