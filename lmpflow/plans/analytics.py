"""Price analytics over the hourly series.

All of these are aggregations with partial (map-side) combining; the only
window is the per-month top-k, which Spark plans with a partial group limit
before its shuffle so that only k rows per month leave each task.
Approximate statistics use mergeable sketches (`percentile_approx`,
`approx_count_distinct`), so their state per group stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmpflow.functions.clock import report_date
from lmpflow.functions.keys import delivery_day, feed_of
from lmpflow.operators.feeds import dam_hourly, rtm_hourly
from lmpflow.operators.validate import NODE_COLUMN
from lmpflow.plans.feeds import dam_daily, rtm_chosen_hourly
from lmpflow.schemas import MARKET_TZ
from lmpflow.session import dealt_out, work_dir
from lmpflow.sources.objects import path_exists
from lmpflow.sources.tables import raw_table, read_table

QUANTILE_ACCURACY = 10_000


def _hour_id():
    return F.struct("date", "repeated_hour_flag")


def daily_node_stats(daily: DataFrame) -> DataFrame:
    """Daily min, max and mean day-ahead price per node, priced and negative hours."""
    neg = F.col("dam") < 0
    return daily.groupBy("node", F.to_date("date").alias("day")).agg(
        F.min("dam").alias("min_price"),
        F.max("dam").alias("max_price"),
        F.avg("dam").alias("mean_price"),
        F.count_distinct("date", "repeated_hour_flag").alias("hours"),
        F.count_distinct(F.when(neg, F.col("date")), F.when(neg, F.col("repeated_hour_flag"))).alias("negative_hours"),
    )


def _curves(daily: DataFrame, rtm: DataFrame) -> DataFrame:
    return daily.select(F.lit("dam").alias("curve"), "node", "date", "repeated_hour_flag", F.col("dam").alias("price")).unionByName(
        rtm.select(F.lit("rtm").alias("curve"), "node", "date", "repeated_hour_flag", F.col("rtm").alias("price"))
    )


def negative_price_hours(daily: DataFrame, rtm: DataFrame) -> DataFrame:
    """Per curve, node and month: hours, hours with a negative price, lowest price."""
    rows = _curves(daily, rtm)
    neg = F.col("price") < 0
    return rows.groupBy("curve", "node", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count_distinct("date", "repeated_hour_flag").alias("hours"),
        F.count_distinct(F.when(neg, F.col("date")), F.when(neg, F.col("repeated_hour_flag"))).alias("negative_hours"),
        F.min("price").alias("min_price"),
    )


def top_price_hours(rtm: DataFrame, k: int = 10) -> DataFrame:
    """The k highest hourly real-time prices of each month over all nodes."""
    w = Window.partitionBy(F.year("date"), F.month("date")).orderBy(
        F.col("rtm").desc(), F.col("node").asc(), F.col("date").asc(), F.col("repeated_hour_flag").asc()
    )
    ranked = rtm.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.year("date").alias("year"), F.month("date").alias("month"), F.col("rank").cast("int").alias("rank"),
        "node", "date", "repeated_hour_flag", "rtm",
    )


def monthly_node_average(daily: DataFrame, rtm: DataFrame) -> DataFrame:
    """Monthly average per node and curve, each hour weighted once."""
    hourly = _curves(daily, rtm).groupBy("curve", "node", "date", "repeated_hour_flag").agg(F.avg("price").alias("price"))
    return hourly.groupBy("curve", "node", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("*").alias("hours"), F.avg("price").alias("avg_price"), F.max("price").alias("max_price")
    )


def monthly_price_quantiles(daily: DataFrame, rtm: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per node, curve and month."""
    rows = _curves(daily, rtm)
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("curve", "node", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("*").alias("n"), q.alias("_q")
    ).select(
        "curve", "node", "year", "month", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def distinct_nodes_approx(dam_raw: DataFrame, rtm_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct priced nodes per feed and report day."""
    out = None
    for feed, raw in (("dam", dam_raw), ("rtm", rtm_raw)):
        node = F.col(NODE_COLUMN[feed])
        rows = raw.select(report_date("DeliveryDate").alias("day"), node.alias("node")).where(
            F.col("day").isNotNull() & F.col("node").isNotNull()
        )
        agg = rows.groupBy("day").agg(F.approx_count_distinct("node", rsd).alias("nodes")).select(
            F.lit(feed).alias("feed"), "day", "nodes"
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def system_hourly_median(rtm: DataFrame) -> DataFrame:
    """Approximate median real-time price over all nodes for every hour."""
    return rtm.groupBy("date", "repeated_hour_flag").agg(
        F.count("*").alias("nodes"), F.percentile_approx("rtm", 0.5, QUANTILE_ACCURACY).alias("median")
    )


def node_price_volatility(rtm: DataFrame) -> DataFrame:
    """Per node and day of the hourly real-time prices: hours, lowest,
    highest, range and sample standard deviation (null for a single hour)."""
    return rtm.groupBy("node", F.to_date("date").alias("day")).agg(
        F.count("*").alias("hours"),
        F.min("rtm").alias("min_price"),
        F.max("rtm").alias("max_price"),
        (F.max("rtm") - F.min("rtm")).alias("price_range"),
        F.stddev_samp("rtm").alias("stddev"),
    )


def dam_rtm_spread(daily: DataFrame, rtm: DataFrame) -> DataFrame:
    """Real-time minus day-ahead price per node and hour priced in both."""
    dam = daily.groupBy("node", "date", "repeated_hour_flag").agg(F.avg("dam").alias("dam"))
    return dam.join(rtm.select("node", "date", "repeated_hour_flag", "rtm"), ["node", "date", "repeated_hour_flag"]).select(
        "node", "date", "repeated_hour_flag", "dam", "rtm", (F.col("rtm") - F.col("dam")).alias("spread")
    )


def node_first_last_seen(dam_rows: DataFrame, rtm_rows: DataFrame) -> DataFrame:
    """First and last priced hour of every node in each market."""
    dam = dam_rows.groupBy("node").agg(
        F.min("date").alias("first_dam"), F.max("date").alias("last_dam"),
        F.count_distinct("date", "repeated_hour_flag").alias("dam_hours"),
    )
    rtm = rtm_rows.groupBy("node").agg(
        F.min("date").alias("first_rtm"), F.max("date").alias("last_rtm"),
        F.count_distinct("date", "repeated_hour_flag").alias("rtm_hours"),
    )
    return dam.join(rtm, "node", "full").select(
        "node", "first_dam", "last_dam", "dam_hours", "first_rtm", "last_rtm", "rtm_hours"
    )


def with_utc_instant(daily: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Add `hour_start_utc`, the instant a local hour begins, and `_valid`.

    On the autumn change day the first 01:00 (flag 0) is the daylight instant
    and the repeated one (flag 1) the standard instant an hour later. Local
    hours skipped by the spring change, and flag-1 rows at an hour that is not
    repeated, are not valid.
    """
    zone = F.lit(tz)
    utc = F.lit("UTC")
    first = F.convert_timezone(zone, utc, F.col("date"))
    exists = F.convert_timezone(utc, zone, first) == F.col("date")
    repeated = F.convert_timezone(utc, zone, first + F.expr("INTERVAL 1 HOUR")) == F.col("date")
    wall = F.when(F.col("repeated_hour_flag") == 1, first + F.expr("INTERVAL 1 HOUR")).otherwise(first)
    instant = F.make_timestamp(
        F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall), F.minute(wall), F.second(wall), utc
    )
    valid = exists & ((F.col("repeated_hour_flag") == 0) | repeated)
    return daily.withColumn("hour_start_utc", instant).withColumn("_valid", valid)


def utc_hourly_prices(daily: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Day-ahead rows with the UTC instant of their hour; invalid local hours
    are left out (see `utc_quarantine`)."""
    return with_utc_instant(daily, tz).where("_valid").select(
        "node", "date", "repeated_hour_flag", "hour_start_utc", "dam"
    )


def utc_quarantine(daily: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Rows whose local hour does not exist in the zone or is not repeated."""
    return with_utc_instant(daily, tz).where(~F.col("_valid")).drop("_valid", "hour_start_utc")


LATEST_COLUMNS = ["node", "date", "repeated_hour_flag", "price", "source_key", "modified_at", "line_no"]


def _latest_per_key(rows: DataFrame) -> DataFrame:
    """Per (node, date, flag) the row of the latest modified file, ties to the
    larger key, then the later line. `max_by` over an ordering struct is an
    ordinary aggregate, so it combines map-side."""
    order = F.struct("modified_at", "source_key", "line_no")
    kept = F.max_by(F.struct("price", "source_key", "modified_at", "line_no"), order).alias("_kept")
    return rows.groupBy("node", "date", "repeated_hour_flag").agg(kept).select(
        "node", "date", "repeated_hour_flag", "_kept.*"
    )


def latest_candidates(dam_raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Hourly day-ahead rows of the given reports reduced to one per key, with
    their file's modified_at (LATEST_COLUMNS)."""
    rows = dam_hourly(dam_raw, keep=["file_key", "line_no"]).join(
        listing.select("file_key", "modified_at"), "file_key", "left"
    )
    return _latest_per_key(
        rows.select(
            "node", "date", "repeated_hour_flag", F.col("dam").alias("price"),
            F.col("file_key").alias("source_key"), "modified_at", "line_no",
        )
    )


def upsert_latest(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """A keyed latest-price table after applying newer rows: changed keys are
    replaced, new keys inserted, older incoming rows ignored. The result does
    not depend on the order batches are applied in."""
    return _latest_per_key(state.select(*LATEST_COLUMNS).unionByName(incoming.select(*LATEST_COLUMNS)))


def apply_latest(spark: SparkSession, incoming: DataFrame, path: str) -> None:
    """Upsert `incoming` into the keyed table at `path`, partitioned by month.

    Only the months the incoming rows fall in are read and replaced; the new
    months are first written to the shared work folder, because a partition
    cannot be overwritten by a plan that still reads it.
    """
    month = F.date_format("date", "yyyyMM")
    incoming = incoming.withColumn("month_key", month)
    if path_exists(path):
        months = incoming.select("month_key").distinct()
        state = spark.read.parquet(path).join(months, "month_key", "left_semi")
        merged = upsert_latest(state, incoming)
    else:
        merged = incoming.select(*LATEST_COLUMNS)
    staged = work_dir(spark, "latest")
    merged.withColumn("month_key", month).write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "month_key"
    ).parquet(path)


def latest_price_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("node", "date", "repeated_hour_flag", "price", "source_key")


def _files_with_day(listing: DataFrame, feed: str, day_offset: int, first_day=None, last_day=None) -> DataFrame:
    files = listing.select(
        "file_key", feed_of("file_key").alias("feed"), delivery_day("file_key", day_offset).alias("delivery_day")
    ).where((F.col("feed") == feed) & F.col("delivery_day").isNotNull())
    if first_day is not None:
        files = files.where(F.col("delivery_day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        files = files.where(F.col("delivery_day") <= F.lit(last_day).cast("date"))
    return files


def dam_all_files_hourly(listing: DataFrame, dam_raw: DataFrame, day_offset: int = 1, first_day=None, last_day=None) -> DataFrame:
    """Distinct day-ahead hourly prices from every file of each day, with the
    number of files that gave each."""
    files = _files_with_day(listing, "dam", day_offset, first_day, last_day)
    rows = dam_hourly(dam_raw.join(files.select("file_key"), "file_key", "left_semi"), keep=["file_key"])
    # Reports rarely repeat an hour of their own, so collecting rows before the shuffle only takes memory.
    return dealt_out(rows, "date", "node").groupBy("date", "node", "dam", "repeated_hour_flag").agg(F.count_distinct("file_key").alias("files"))


def rtm_all_files_hourly(listing: DataFrame, rtm_raw: DataFrame, day_offset: int = 1, first_day=None, last_day=None) -> DataFrame:
    """Hourly real-time means over every file of each day in the range."""
    files = _files_with_day(listing, "rtm", day_offset, first_day, last_day)
    return rtm_hourly(rtm_raw.join(files.select("file_key"), "file_key", "left_semi"))


def repost_diff(listing: DataFrame, dam_raw: DataFrame) -> DataFrame:
    """Day-ahead prices of later files of a day that the chosen file lacks."""
    files = _files_with_day(listing, "dam", 1)
    w = Window.partitionBy("delivery_day")
    files = files.withColumn("chosen", F.col("file_key") == F.min("file_key").over(w))
    rows = dam_hourly(dam_raw.join(files.select("file_key", "delivery_day", "chosen"), "file_key"), keep=["file_key", "delivery_day", "chosen"])
    hour = ["delivery_day", "node", "date", "repeated_hour_flag"]
    # All reports of a day and node meet once; what follows needs no other shuffle.
    prices = dealt_out(rows, "delivery_day", "node").groupBy(*hour, "dam").agg(
        F.max("chosen").alias("chosen"), F.collect_set(F.when(~F.col("chosen"), F.col("file_key"))).alias("later_keys")
    )
    lowest = F.min(F.when(F.col("chosen"), F.col("dam"))).over(Window.partitionBy(*hour))
    return prices.withColumn("chosen_price", lowest).where(~F.col("chosen")).select(
        "delivery_day", F.explode("later_keys").alias("later_key"), "node", "date", "repeated_hour_flag", F.col("dam").alias("later_price"), "chosen_price"
    )


# Jobs over a folder of tables -------------------------------------------------


def _daily(spark, root):
    return dam_daily(read_table(spark, root, "report_files"), raw_table(spark, root, "dam"))


def _rtm(spark, root):
    return rtm_chosen_hourly(read_table(spark, root, "report_files"), raw_table(spark, root, "rtm"))


def run_daily_node_stats(spark: SparkSession, root: str) -> DataFrame:
    return daily_node_stats(_daily(spark, root))


def run_negative_price_hours(spark: SparkSession, root: str) -> DataFrame:
    return negative_price_hours(_daily(spark, root), _rtm(spark, root))


def run_top_price_hours(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_price_hours(_rtm(spark, root), k)


def run_monthly_node_average(spark: SparkSession, root: str) -> DataFrame:
    return monthly_node_average(_daily(spark, root), _rtm(spark, root))


def run_monthly_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return monthly_price_quantiles(_daily(spark, root), _rtm(spark, root))


def run_distinct_nodes_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_nodes_approx(raw_table(spark, root, "dam"), raw_table(spark, root, "rtm"))


def run_system_hourly_median(spark: SparkSession, root: str) -> DataFrame:
    return system_hourly_median(_rtm(spark, root))


def run_node_price_volatility(spark: SparkSession, root: str) -> DataFrame:
    return node_price_volatility(_rtm(spark, root))


def run_dam_rtm_spread(spark: SparkSession, root: str) -> DataFrame:
    return dam_rtm_spread(_daily(spark, root), _rtm(spark, root))


def run_node_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return node_first_last_seen(dam_hourly(raw_table(spark, root, "dam")), rtm_hourly(raw_table(spark, root, "rtm")))


def run_utc_hourly_prices(spark: SparkSession, root: str, tz: str = MARKET_TZ) -> DataFrame:
    return utc_hourly_prices(_daily(spark, root), tz)


def run_latest_price_upsert(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build the keyed latest-price table by upserting the reports in two
    batches (split by key hash, so the order of files is arbitrary)."""
    listing = read_table(spark, root, "report_files")
    raw = raw_table(spark, root, "dam")
    path = path or work_dir(spark, "latest-prices") + "/table"
    half = F.pmod(F.xxhash64("file_key"), F.lit(2))
    for part in (1, 0):
        apply_latest(spark, latest_candidates(raw.where(half == part), listing), path)
    return latest_price_table(spark, path)


def run_dam_all_files_hourly(spark: SparkSession, root: str, day_offset: int = 1) -> DataFrame:
    return dam_all_files_hourly(read_table(spark, root, "report_files"), raw_table(spark, root, "dam"), day_offset)


def run_rtm_all_files_hourly(spark: SparkSession, root: str, day_offset: int = 1) -> DataFrame:
    return rtm_all_files_hourly(read_table(spark, root, "report_files"), raw_table(spark, root, "rtm"), day_offset)


def run_repost_diff(spark: SparkSession, root: str) -> DataFrame:
    return repost_diff(read_table(spark, root, "report_files"), raw_table(spark, root, "dam"))
