"""Approximate statistics against exact brute force, and UTC instants of
local market hours around both clock changes."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from lmpflow.plans import analytics
from lmpflow.plans.feeds import rtm_chosen_hourly
from lmpflow.sources.tables import raw_table, read_table

T = dt.datetime


def within_rank(values: list[float], q: float, got: float) -> bool:
    n = len(values)
    ordered = sorted(values)
    lo = q * n - (0.01 * n + 1)
    hi = q * n + (0.01 * n + 1)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(lo <= r <= hi for r in ranks)


def test_monthly_quantiles_rank_bound(spark, medium):
    daily = analytics._daily(spark, medium)
    rtm = analytics._rtm(spark, medium)
    got = analytics.monthly_price_quantiles(daily, rtm).collect()
    values = defaultdict(list)
    for r in analytics._curves(daily, rtm).collect():
        values[(r.curve, r.node, r.date.year, r.date.month)].append(r.price)
    assert len(got) == len(values)
    for r in got:
        vals = values[(r.curve, r.node, r.year, r.month)]
        assert r.n == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert within_rank(vals, q, v), (r, q)


def test_system_median_rank_bound(spark, medium):
    rtm = analytics._rtm(spark, medium)
    got = analytics.system_hourly_median(rtm).collect()
    values = defaultdict(list)
    for r in rtm.collect():
        values[(r.date, r.repeated_hour_flag)].append(r.rtm)
    assert len(got) == len(values)
    for r in got:
        vals = values[(r.date, r.repeated_hour_flag)]
        assert r.nodes == len(vals)
        assert within_rank(vals, 0.5, r.median)


def test_distinct_nodes_bound(spark, medium):
    got = analytics.run_distinct_nodes_approx(spark, medium).collect()
    exact = defaultdict(set)
    for feed, raw, node in (("dam", raw_table(spark, medium, "dam"), "SettlementPoint"),
                            ("rtm", raw_table(spark, medium, "rtm"), "SettlementPointName")):
        for r in raw.select(F.try_to_date("DeliveryDate", "M/d/yyyy").alias("d"), F.col(node).alias("n")).collect():
            if r.d is not None and r.n is not None:
                exact[(feed, r.d)].add(r.n)
    assert len(got) == len(exact)
    for r in got:
        true = len(exact[(r.feed, r.day)])
        assert abs(r.nodes - true) <= (2 if true < 40 else 0.05 * true)


def test_top_k_matches_sort(spark, medium):
    rtm = rtm_chosen_hourly(read_table(spark, medium, "report_files"), raw_table(spark, medium, "rtm"))
    got = analytics.top_price_hours(rtm, 3).collect()
    by_month = defaultdict(list)
    for r in rtm.collect():
        by_month[(r.date.year, r.date.month)].append((-r.rtm, r.node, r.date, r.repeated_hour_flag))
    want = []
    for (y, m), rows in by_month.items():
        for i, (neg, node, date, flag) in enumerate(sorted(rows)[:3]):
            want.append((y, m, i + 1, node, date, flag, -neg))
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_utc_instants_around_clock_changes(spark):
    rows = [
        ("N1", T(2022, 11, 6, 0), 0, 1.0),
        ("N1", T(2022, 11, 6, 1), 0, 2.0),
        ("N1", T(2022, 11, 6, 1), 1, 3.0),
        ("N1", T(2022, 11, 6, 2), 0, 4.0),
        ("N1", T(2022, 3, 13, 1), 0, 5.0),
        ("N1", T(2022, 3, 13, 2), 0, 6.0),
        ("N1", T(2022, 3, 13, 3), 0, 7.0),
        ("N1", T(2022, 7, 1, 5), 1, 8.0),
    ]
    daily = spark.createDataFrame(rows, "node string, date timestamp_ntz, repeated_hour_flag int, dam double")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = {(r.date, r.repeated_hour_flag): r.hour_start_utc for r in analytics.utc_hourly_prices(daily).collect()}
        bad = sorted((r.date, r.repeated_hour_flag) for r in analytics.utc_quarantine(daily).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[(T(2022, 11, 6, 0), 0)] == T(2022, 11, 6, 5)
    assert got[(T(2022, 11, 6, 1), 0)] == T(2022, 11, 6, 6)
    assert got[(T(2022, 11, 6, 1), 1)] == T(2022, 11, 6, 7)
    assert got[(T(2022, 11, 6, 2), 0)] == T(2022, 11, 6, 8)
    assert got[(T(2022, 3, 13, 1), 0)] == T(2022, 3, 13, 7)
    assert got[(T(2022, 3, 13, 3), 0)] == T(2022, 3, 13, 8)
    assert bad == [(T(2022, 3, 13, 2), 0), (T(2022, 7, 1, 5), 1)]


def test_utc_job_on_tables(spark, small):
    df = analytics.run_utc_hourly_prices(spark, small)
    daily = analytics._daily(spark, small)
    assert df.count() + analytics.utc_quarantine(daily).count() == daily.count()
    assert dict(df.dtypes)["hour_start_utc"] == "timestamp"
