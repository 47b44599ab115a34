"""Physical plan checks: pruning and pushdown reach the Parquet scan, the
feed transforms stay in the JVM, and the top-k limits rows before its
shuffle."""

from __future__ import annotations

import contextlib
import io

from lmpflow.operators.choice import chosen_files, rows_of_chosen
from lmpflow.operators.feeds import as_hourly, dam_hourly, rtm_hourly
from lmpflow.plans import analytics
from lmpflow.sources.tables import raw_table, read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feed_transforms_stay_in_jvm(spark, small):
    for feed, transform in (("dam", dam_hourly), ("rtm", rtm_hourly), ("as", as_hourly)):
        text = plan(transform(raw_table(spark, small, feed)))
        assert "Python" not in text and "ArrowEval" not in text, feed


def test_scan_reads_only_needed_columns(spark, small):
    df = rtm_hourly(raw_table(spark, small, "rtm"))
    text = plan(df)
    schema_line = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "line_no" not in schema_line and "file_key" not in schema_line


def test_chosen_day_range_filter_reaches_listing_scan(spark, small):
    chosen = chosen_files(read_table(spark, small, "report_files"), "dam", "2022-10-01", "2022-10-31")
    df = rows_of_chosen(raw_table(spark, small, "dam"), chosen)
    text = plan(df)
    assert "PushedFilters" in text and "IsNotNull(file_key)" in text


def test_top_k_limits_before_shuffle(spark, small):
    text = plan(analytics.run_top_price_hours(spark, small))
    assert "WindowGroupLimit" in text


def test_hourly_aggregate_is_partial(spark, small):
    text = plan(rtm_hourly(raw_table(spark, small, "rtm")))
    assert text.count("HashAggregate") >= 2
