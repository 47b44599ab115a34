"""Data-quality jobs: quarantine, repeated lines, late rows, clock-change
checks, gaps, coverage against the clock and ancillary-service completeness.

Per-node series work starts from distinct (node, date, flag) hours, which are
bounded by the calendar, so a node that holds a large share of raw rows does
not make any single task large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmpflow.functions.clock import fall_back_day, flag_code, hour_start, hours_in_day, report_date, spring_forward_day
from lmpflow.functions.keys import curve_name, delivery_day
from lmpflow.functions.prices import exact_mean
from lmpflow.operators.choice import chosen_files, dated_files, rows_of_chosen
from lmpflow.operators.feeds import as_hour_products, as_hourly
from lmpflow.operators.validate import HOUR_COLUMN, key_fields_ok, row_validation, with_checks
from lmpflow.plans.feeds import dam_daily, rtm_daily
from lmpflow.schemas import AS_CURVES, AS_PRODUCT_CURVES, REPORT_COLUMNS
from lmpflow.session import dealt_out
from lmpflow.sources.tables import raw_table, read_table


def raw_row_validation(dam_raw: DataFrame, as_raw: DataFrame, rtm_raw: DataFrame) -> DataFrame:
    """Every raw row the feed transforms drop or reject, with the reason."""
    return row_validation(dam_raw, "dam").unionByName(row_validation(as_raw, "as")).unionByName(
        row_validation(rtm_raw, "rtm")
    )


def raw_duplicate_lines(dam_raw: DataFrame, as_raw: DataFrame, rtm_raw: DataFrame) -> DataFrame:
    """Files with lines equal in every report column to an earlier line.

    Grouping treats nulls as equal and NaN as equal to NaN, which is the
    comparison wanted here. Lines are dealt out by file and hour: equal ones
    meet, and neighbours with the same long key shrink to little in the shuffle.
    """
    out = None
    for feed, raw in (("dam", dam_raw), ("as", as_raw), ("rtm", rtm_raw)):
        lines = dealt_out(raw.select("file_key", *REPORT_COLUMNS[feed]), "file_key", HOUR_COLUMN[feed])
        per_line = lines.groupBy("file_key", *REPORT_COLUMNS[feed]).agg(F.count("*").alias("n"))
        per_file = per_line.groupBy("file_key").agg(
            F.sum("n").cast("long").alias("lines"), F.count("*").cast("long").alias("distinct_lines")
        )
        f = per_file.select(
            F.lit(feed).alias("feed"), "file_key", "lines", "distinct_lines",
            (F.col("lines") - F.col("distinct_lines")).alias("repeated"),
        ).where(F.col("repeated") > 0)
        out = f if out is None else out.unionByName(f)
    return out


def late_rows_report(dam_raw: DataFrame, as_raw: DataFrame, rtm_raw: DataFrame) -> DataFrame:
    """Rows dated another day than their file's delivery day, per file and day."""
    out = None
    for feed, raw in (("dam", dam_raw), ("as", as_raw), ("rtm", rtm_raw)):
        rows = raw.select(
            "file_key",
            delivery_day("file_key").alias("delivery_day"),
            report_date("DeliveryDate").alias("row_day"),
        ).where(F.col("row_day").isNotNull() & F.col("delivery_day").isNotNull())
        late = (
            rows.where(F.col("row_day") != F.col("delivery_day"))
            .groupBy("file_key", "delivery_day", "row_day")
            .agg(F.count("*").alias("rows"))
            .select(F.lit(feed).alias("feed"), "file_key", "delivery_day", "row_day", "rows")
        )
        out = late if out is None else out.unionByName(late)
    return out


def dst_repeated_hour_check(daily: DataFrame) -> DataFrame:
    """Per node and day: both copies of 01:00 on the autumn change day, and no
    repeated-hour flag anywhere else."""
    day = F.to_date("date")
    at_one = F.hour("date") == 1
    grouped = daily.groupBy("node", day.alias("day")).agg(
        F.sum((at_one & (F.col("repeated_hour_flag") == 0)).cast("long")).alias("first_copy"),
        F.sum((at_one & (F.col("repeated_hour_flag") == 1)).cast("long")).alias("second_copy"),
        F.sum((~at_one & (F.col("repeated_hour_flag") == 1)).cast("long")).alias("stray"),
        F.max("repeated_hour_flag").alias("_any_flag"),
    )
    change = F.col("day") == fall_back_day(F.year("day"))
    return grouped.withColumn("change_day", change).where(change | (F.col("_any_flag") == 1)).select(
        "node",
        "day",
        "change_day",
        "first_copy",
        "second_copy",
        "stray",
        (F.col("change_day") & (F.col("first_copy") >= 1) & (F.col("second_copy") >= 1) & (F.col("stray") == 0)).alias(
            "ok"
        ),
    )


def _is_expected(ts, flag):
    """Whether (hour-beginning ts, flag) is a real clock hour in the market."""
    day = F.to_date(ts)
    spring_gap = (day == spring_forward_day(F.year(day))) & (F.hour(ts) == 2)
    repeated = (day == fall_back_day(F.year(day))) & (F.hour(ts) == 1)
    return F.when(flag == 0, ~spring_gap).otherwise(repeated)


def missing_hours(daily: DataFrame) -> DataFrame:
    """Expected clock hours missing from each node's series between its first
    and last priced hour.

    Consecutive present hours are paired with `lag`, and only the span between
    the two of a pair is expanded, so the work grows with the hours present
    and missing, not with the node count times the calendar.
    """
    hours = daily.select("node", "date", "repeated_hour_flag").distinct()
    w = Window.partitionBy("node").orderBy("date", "repeated_hour_flag")
    pairs = hours.select(
        "node",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("repeated_hour_flag").over(w).alias("prev_flag"),
        F.col("date").alias("next_date"),
        F.col("repeated_hour_flag").alias("next_flag"),
    ).where(F.col("prev_date").isNotNull())
    gaps = pairs.where(
        (F.col("next_date") > F.col("prev_date") + F.expr("INTERVAL 1 HOUR"))
        | ((F.col("next_date") == F.col("prev_date") + F.expr("INTERVAL 1 HOUR")) & ((F.col("prev_flag") == 0) | (F.col("next_flag") == 1)))
    )
    slots = gaps.select(
        "node", "prev_date", "prev_flag", "next_date", "next_flag",
        F.explode(F.sequence("prev_date", "next_date", F.expr("INTERVAL 1 HOUR"))).alias("date"),
    ).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("repeated_hour_flag"))
    after_prev = (F.col("date") > F.col("prev_date")) | (
        (F.col("date") == F.col("prev_date")) & (F.col("repeated_hour_flag") > F.col("prev_flag"))
    )
    before_next = (F.col("date") < F.col("next_date")) | (
        (F.col("date") == F.col("next_date")) & (F.col("repeated_hour_flag") < F.col("next_flag"))
    )
    return slots.where(after_prev & before_next & _is_expected(F.col("date"), F.col("repeated_hour_flag"))).select(
        "node", "date", F.col("repeated_hour_flag").cast("int").alias("repeated_hour_flag")
    )


def node_month_coverage(daily: DataFrame, listing: DataFrame) -> DataFrame:
    """Per node and month: expected clock hours of the covered days versus
    distinct day-ahead hours present."""
    span = dated_files(listing, "dam").agg(F.min("delivery_day").alias("first"), F.max("delivery_day").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    expected = days.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.sum(hours_in_day(F.col("day"))).cast("int").alias("expected_hours")
    )
    present = (
        daily.select("node", "date", "repeated_hour_flag")
        .distinct()
        .groupBy("node", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count("*").cast("int").alias("present_hours"))
    )
    return present.join(expected, ["year", "month"], "left").select(
        "node",
        "year",
        "month",
        F.coalesce("expected_hours", F.lit(0)).cast("int").alias("expected_hours"),
        "present_hours",
        (F.coalesce("expected_hours", F.lit(0)) - F.col("present_hours")).cast("int").alias("missing_hours"),
    )


def rtm_partial_hours(raw_chosen: DataFrame) -> DataFrame:
    """Real-time hours whose mean rests on fewer than four priced intervals."""
    checked = with_checks(raw_chosen, "rtm").where(key_fields_ok() & F.col("SettlementPointName").isNotNull())
    price = F.col("SettlementPointPrice")
    priced = price.isNotNull() & ~F.isnan(price)
    grouped = checked.groupBy(
        F.col("SettlementPointName").alias("node"),
        hour_start(F.col("_day"), F.col("_hour")).alias("date"),
        flag_code("DSTFlag").alias("repeated_hour_flag"),
    ).agg(
        F.count_distinct(F.when(priced, F.col("DeliveryInterval"))).alias("intervals"),
        F.sum(priced.cast("long")).alias("rows"),
        exact_mean(F.when(priced, price)).alias("rtm"),
    )
    return grouped.where((F.col("rows") >= 1) & (F.col("intervals") < 4)).select(
        "node", "date", "repeated_hour_flag", "intervals", F.col("rows").cast("long").alias("rows"), "rtm"
    )


def as_day_completeness(raw_chosen: DataFrame) -> DataFrame:
    """Per chosen AS file and delivery date: hours, hours that survive the
    completeness rule, products priced that day and curves absent that day."""
    hours = as_hour_products(raw_chosen, keep=["delivery_day"]).withColumn("day", F.to_date("date"))
    kept = as_hourly(raw_chosen, scope=["delivery_day"]).groupBy("delivery_day", F.to_date("date").alias("day")).agg(
        F.count("*").alias("kept_hours")
    )
    per_day = hours.groupBy("delivery_day", "day").agg(
        F.count("*").alias("hours"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("priced")))).alias("products"),
    )
    priced_curves = F.transform("products", lambda p: curve_name(p))
    absent = F.filter(F.array(*[F.lit(c) for c in AS_CURVES]), lambda c: ~F.array_contains(priced_curves, c))
    return per_day.join(kept, ["delivery_day", "day"], "left").select(
        "delivery_day",
        "day",
        F.col("hours").cast("long").alias("hours"),
        F.coalesce("kept_hours", F.lit(0)).cast("long").alias("kept_hours"),
        "products",
        absent.alias("absent_curves"),
    )


def as_products_seen(as_raw: DataFrame) -> DataFrame:
    """When each ancillary-service product appears priced in the reports."""
    rows = as_raw.select(
        "AncillaryType", report_date("DeliveryDate").alias("day"), "MCPC"
    ).where(F.col("AncillaryType").isNotNull() & F.col("day").isNotNull())
    priced = F.col("MCPC").isNotNull() & ~F.isnan("MCPC")
    priced_day = F.when(priced, F.col("day"))
    return rows.groupBy(F.col("AncillaryType").alias("product")).agg(
        F.min(priced_day).alias("first_day"),
        F.max(priced_day).alias("last_day"),
        F.count_distinct(priced_day).alias("days"),
        F.count("*").alias("rows"),
    ).withColumn("published", F.col("product").isin(*AS_PRODUCT_CURVES))


# Jobs over a folder of tables -------------------------------------------------


def _raws(spark, root):
    return raw_table(spark, root, "dam"), raw_table(spark, root, "as"), raw_table(spark, root, "rtm")


def _daily(spark, root):
    return dam_daily(read_table(spark, root, "report_files"), raw_table(spark, root, "dam"))


def run_raw_row_validation(spark: SparkSession, root: str) -> DataFrame:
    return raw_row_validation(*_raws(spark, root))


def run_raw_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return raw_duplicate_lines(*_raws(spark, root))


def run_late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return late_rows_report(*_raws(spark, root))


def run_dst_repeated_hour_check(spark: SparkSession, root: str) -> DataFrame:
    return dst_repeated_hour_check(_daily(spark, root))


def run_missing_hours(spark: SparkSession, root: str) -> DataFrame:
    return missing_hours(_daily(spark, root))


def run_node_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    return node_month_coverage(_daily(spark, root), read_table(spark, root, "report_files"))


def run_rtm_partial_hours(spark: SparkSession, root: str) -> DataFrame:
    raw = rtm_daily(read_table(spark, root, "report_files"), raw_table(spark, root, "rtm"))
    return rtm_partial_hours(raw)


def run_as_day_completeness(spark: SparkSession, root: str) -> DataFrame:
    listing = read_table(spark, root, "report_files")
    raw = rows_of_chosen(raw_table(spark, root, "as"), chosen_files(listing, "as"))
    return as_day_completeness(raw)


def run_as_products_seen(spark: SparkSession, root: str) -> DataFrame:
    return as_products_seen(raw_table(spark, root, "as"))
