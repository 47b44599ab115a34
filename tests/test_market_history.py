"""Gapless history, restated files and price spikes, on rows made up for each test."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from lmpflow.functions.clock import clock_hour, clock_hour_number
from lmpflow.plans.history import market_history
from lmpflow.streaming import spikes

T = dt.datetime
HOURLY = "node string, date timestamp_ntz, repeated_hour_flag int, {} double"
CURVES = "date timestamp_ntz, repeated_hour_flag int, regup double, regdown double, spin double, nonspin double"
DAM = "file_key string, line_no int, DeliveryDate string, HourEnding string, SettlementPoint string, SettlementPointPrice double, DSTFlag string"
AS = "file_key string, line_no int, DeliveryDate string, HourEnding string, AncillaryType string, MCPC double, DSTFlag string"
RTM = (
    "file_key string, line_no int, DeliveryDate string, DeliveryHour int, DeliveryInterval int, SettlementPointName string, SettlementPointPrice double, DSTFlag string"
)


def test_clock_hours_have_no_gap_and_no_double(spark):
    days = [(2022, 3, 12), (2022, 3, 13), (2022, 3, 14), (2022, 11, 5), (2022, 11, 6), (2022, 11, 7), (2022, 12, 31), (2023, 1, 1)]
    rows = [(T(*day, h), flag) for day in days for h in range(24) for flag in (0, 1)]
    number = clock_hour_number(F.col("date"), F.col("flag"))
    found = spark.createDataFrame(rows, "date timestamp_ntz, flag int").select("date", "flag", number.alias("n"), clock_hour(number).alias("back")).collect()
    real = {(r.date, r.flag): r.n for r in found if tuple(r.back) == (r.date, r.flag)}
    expected = {(t, f) for t, f in rows if (f == 0 and t != T(2022, 3, 13, 2)) or (f == 1 and t == T(2022, 11, 6, 1))}
    assert set(real) == expected
    for first, hours in ((T(2022, 3, 12), 71), (T(2022, 11, 5), 73), (T(2022, 12, 31), 48)):
        own = sorted(n for (t, _), n in real.items() if first <= t < first + dt.timedelta(days=3))
        assert own == list(range(own[0], own[0] + hours))


def test_history_fills_between_prices_and_names_what_it_filled(spark):
    dam = [("n", T(2022, 11, 6, 0), 0, 10.0), ("n", T(2022, 11, 6, 3), 0, 18.0), ("n", T(2022, 11, 6, 2), 1, 99.0), ("one", T(2022, 3, 13, 4), 0, 1.0)]
    rtm = [("n", T(2022, 11, 6, 1), 1, 5.0), ("n", T(2022, 11, 6, 4), 0, 2.0), ("one", T(2022, 3, 13, 1), 0, 3.0)]
    services = [(T(2022, 11, 5, 23), 0, 1.0, 4.0, None, 7.0), (T(2022, 11, 6, 1), 0, 3.0, None, None, None), (T(2022, 11, 6, 1), 1, None, 7.0, None, None)]
    found = market_history(spark.createDataFrame(dam, HOURLY.format("dam")), spark.createDataFrame(rtm, HOURLY.format("rtm")), spark.createDataFrame(services, CURVES))
    rows = sorted(map(tuple, found.collect()))
    day = lambda h: T(2022, 11, 6, h)
    assert [r for r in rows if r[0] == "n"] == [
        ("n", day(0), 0, 10.0, None, 2.0, 5.0, None, None, ["regup", "regdown"]),
        ("n", day(1), 0, 12.0, None, 3.0, 6.0, None, None, ["dam", "regdown"]),
        ("n", day(1), 1, 14.0, 5.0, None, 7.0, None, None, ["dam"]),
        ("n", day(2), 0, 16.0, 4.0, None, None, None, None, ["dam", "rtm"]),
        ("n", day(3), 0, 18.0, 3.0, None, None, None, None, ["rtm"]),
        ("n", day(4), 0, None, 2.0, None, None, None, None, []),
    ]
    # The spring change has no 02:00.
    assert [r[1].hour for r in rows if r[0] == "one"] == [1, 3, 4]


def test_spikes_join_whatever_the_order_of_rows(spark, scratch):
    random.seed(3)
    day = "11/06/2022"
    rows = [("f", i, day, h, q, node, random.choice([10.0, 250.0, 900.0]), flag) for i, (h, q, node, flag) in enumerate(
        (h, q, node, flag) for h in range(1, 7) for q in range(1, 5) for node in ("a", "b") for flag in ("N", "Y") if flag == "N" or h == 2
    )]
    known = {}
    for _, _, _, h, q, node, price, flag in rows:
        # Daylight time is five hours behind UTC, standard time six; 01:00 comes twice.
        start = T(2022, 11, 6, h - 1, 15 * q - 15) + dt.timedelta(hours=5 if h == 1 or (h == 2 and flag == "N") else 6)
        if price >= 250:
            known[node, start] = price
    expected = []
    for (node, start), price in sorted(known.items()):
        if expected and expected[-1][0] == node and expected[-1][2] == start:
            last = expected.pop()
            expected.append((node, last[1], start + dt.timedelta(minutes=15), last[3] + 1, max(last[4], price)))
        else:
            expected.append((node, start, start + dt.timedelta(minutes=15), 1, price))
    # Repeated, misplaced and unpriced rows change nothing.
    odd = [("f", 900, day, 3, 5, "a", 999.0, "N"), ("f", 901, day, 3, None, "a", 999.0, "N"), ("f", 902, day, 9, 1, "a", 999.0, "Y"), ("f", 903, "03/13/2022", 3, 1, "a", 999.0, "N"),
           ("f", 904, day, 3, 1, "a", None, "N"), ("f", 905, day, 3, 1, None, 999.0, "N")]
    every = rows + odd + [(*r[:5], r[5] + "  ", *r[6:]) for r in rows[:10]]
    random.shuffle(every)
    landing = f"{scratch}/landing"
    stream = lambda: spark.readStream.schema(RTM).option("maxFilesPerTrigger", 1).parquet(landing)
    for part in range(3):
        spark.createDataFrame(every[part::3], RTM).coalesce(1).write.mode("append").parquet(landing)
        spikes.start_spike_stream(stream(), f"{scratch}/episodes", f"{scratch}/checkpoint").awaitTermination()
    seconds = lambda c: F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd HH:mm:ss")).alias(c)
    assert not os.path.exists(f"{scratch}/checkpoint/state")
    found = spikes.spike_stream_result(spark, f"{scratch}/episodes").select("node", seconds("start_utc"), seconds("end_utc"), "intervals", "peak_price")
    assert sorted(map(tuple, found.collect())) == expected
