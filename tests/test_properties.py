"""Properties of the merge and of the exact mean, on generated rows."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

COLS = "output_key string, date timestamp_ntz, price double, repeated_hour_flag int"

row = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.integers(0, 5).map(lambda h: dt.datetime(2022, 11, 6, h)),
    st.one_of(st.none(), st.sampled_from([-2.5, 0.0, 1.25, 20.25, 31.0])),
    st.integers(0, 1),
)


def as_set(df):
    return sorted((r.output_key, r.line_no, r.date, -1e9 if r.price is None else r.price, r.repeated_hour_flag) for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prices=st.lists(st.integers(-500_00, 5000_00).map(lambda c: c / 100), min_size=1, max_size=12), seed=st.integers(0, 99))
def test_exact_mean_order_free(spark, prices, seed):
    from pyspark.sql import functions as F

    from lmpflow.functions.prices import exact_mean

    shuffled = list(prices)
    random.Random(seed).shuffle(shuffled)
    a = spark.createDataFrame([(p,) for p in prices], "p double").repartition(3).agg(exact_mean(F.col("p"))).collect()[0][0]
    b = spark.createDataFrame([(p,) for p in shuffled], "p double").agg(exact_mean(F.col("p"))).collect()[0][0]
    assert a == b
    cents = sum(round(p * 100) for p in prices)
    if cents % len(prices) == 0:
        assert a == (cents // len(prices)) / 100
