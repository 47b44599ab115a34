"""Jobs over many report rows shuffle, parse and format them once."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from lmpflow.operators.feeds import rtm_hourly
from lmpflow.plans.analytics import dam_all_files_hourly, repost_diff
from lmpflow.plans.published import published_duplicates
from lmpflow.plans.quality import raw_duplicate_lines
from lmpflow.schemas import LISTING

KEYS = ["00012331/dam_20240101_a.csv", "00012331/dam_20240101_b.csv"]
DAM = "file_key string, DeliveryDate string, HourEnding string, SettlementPoint string, SettlementPointPrice double, DSTFlag string"
RTM = "file_key string, DeliveryDate string, DeliveryHour int, DeliveryInterval int, SettlementPointName string, SettlementPointPrice double, DSTFlag string"
AS = "file_key string, DeliveryDate string, HourEnding string, AncillaryType string, MCPC double, DSTFlag string"


def row_shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def repartitions(df) -> int:
    """Places where whole rows are dealt out before anything is collected."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression")


def reports(spark):
    prices = [(KEYS[0], 5.0), (KEYS[0], 5.0), (KEYS[0], 4.0), (KEYS[1], 5.0), (KEYS[1], 6.0)]
    return spark.createDataFrame([(key, "01/02/2024", "01:00", "N1", price, "N") for key, price in prices], DAM)


def test_published_duplicates(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("k", day, 1.0, 0), ("k", day, 1.0, 0), ("k", day, 2.0, 0), ("k", day, None, 1)]
    out = published_duplicates(spark.createDataFrame(rows, "output_key string, date timestamp_ntz, price double, repeated_hour_flag int"))
    assert row_shuffles(out) == 1
    assert [tuple(r) for r in out.collect()] == [("k", 4, 3, 1, 1)]


def test_raw_duplicate_lines(spark):
    out = raw_duplicate_lines(reports(spark), spark.createDataFrame([], AS), spark.createDataFrame([], RTM))
    assert [tuple(r) for r in out.collect()] == [("dam", KEYS[0], 3, 2, 1)]
    assert repartitions(out) == 3


def test_reports_of_a_day(spark):
    listing = spark.createDataFrame([(key, 1, dt.datetime(2024, 1, 1)) for key in KEYS], LISTING)
    every = dam_all_files_hourly(listing, reports(spark), 1)
    assert sorted((r.dam, r.files) for r in every.collect()) == [(4.0, 1), (5.0, 2), (6.0, 1)]
    changed = repost_diff(listing, reports(spark))
    assert [(r.later_key, r.later_price, r.chosen_price) for r in changed.collect()] == [(KEYS[1], 6.0, 4.0)]
    assert repartitions(every) == repartitions(changed) == 1


def test_a_report_date_is_parsed_once_to_test_it_and_once_to_use_it(spark):
    rows = [("f", "01/02/2024", 1, i, "N1", float(i), "N") for i in range(1, 5)]
    plan = rtm_hourly(spark.createDataFrame(rows, RTM))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("gettimestamp(") <= 2
