"""What streams and the market history keep in tables, on rows made up for each test."""

import datetime as dt
import os

from lmpflow.plans.history import market_history
from lmpflow.schemas import DAM_REPORT
from lmpflow.streaming import arrivals, hourly

T = dt.datetime


def test_a_stream_without_rejects_leaves_an_empty_quarantine_table(spark, scratch):
    landing, out, rejected, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "rejected", "checkpoint"))
    rows = [("11/06/2022", "01:00", "n", 1.0, "N"), ("11/06/2022", "02:00", "n", 2.0, "Y")]
    spark.createDataFrame(rows, DAM_REPORT).write.parquet(landing)
    hourly.start_dam_stream(spark.readStream.schema(DAM_REPORT).parquet(landing), out, rejected, checkpoint).awaitTermination()
    assert spark.read.parquet(rejected).count() == 0
    assert sorted(map(tuple, hourly.dam_stream_result(spark, out).collect())) == [(T(2022, 11, 6, 0), "n", 1.0, 0), (T(2022, 11, 6, 1), "n", 2.0, 1)]


def test_choices_on_arrival_need_only_the_table_of_decisions(spark, scratch):
    landing, out, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "checkpoint"))
    schema = "file_key string, size_bytes long, modified_at timestamp"
    key = "00012331/dam_20221105_{}.csv".format
    stream = lambda: spark.readStream.schema(schema).parquet(landing)
    for hour, names in enumerate(["m", "zk", "lb"]):
        listed = [(key(name), 1, T(2022, 11, 5, hour, minute)) for minute, name in enumerate(names)]
        spark.createDataFrame(listed, schema).coalesce(1).write.mode("append").parquet(landing)
        arrivals.start_arrivals(stream(), out, checkpoint).awaitTermination()
    found = {r.file_key: (r.chosen_on_arrival, r.displaces_key) for r in spark.read.parquet(out).collect()}
    assert found == {key("m"): (True, None), key("z"): (False, None), key("k"): (True, key("m")), key("l"): (False, None), key("b"): (True, key("k"))}
    assert not os.path.exists(os.path.join(checkpoint, "state"))


def test_history_looks_clock_changes_up(spark):
    hour = (T(2022, 11, 6, 1), 1)
    prices = [spark.createDataFrame([("n", *hour, 2.0)], f"node string, date timestamp_ntz, repeated_hour_flag int, {name} double") for name in ("dam", "rtm")]
    services = spark.createDataFrame([(*hour, 1.0, 1.0, 1.0, 1.0)], "date timestamp_ntz, repeated_hour_flag int, regup double, regdown double, spin double, nonspin double")
    history = market_history(*prices, services)
    assert [tuple(r) for r in history.collect()] == [("n", *hour, 2.0, 2.0, 1.0, 1.0, 1.0, 1.0, [])]
    # Working out a year's clock changes for every row took most of the time.
    assert "next_day" not in history._jdf.queryExecution().toString().lower()
