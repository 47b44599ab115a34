"""Streaming jobs on small row files written by the test, including a
restart from the checkpoint and rows that arrive late."""

from __future__ import annotations

import datetime as dt
import os

from lmpflow.operators.feeds import dam_hourly, rtm_hourly
from lmpflow.schemas import DAM_REPORT, RTM_REPORT
from lmpflow.streaming import arrivals, hourly

T = dt.datetime


def drop(spark, rows, schema, folder, name, stamp):
    """Write one Parquet file of rows into the landing folder, in order."""
    tmp = folder + "-tmp-" + name
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name + ".parquet")
    os.replace(os.path.join(tmp, part), target)
    os.utime(target, (stamp, stamp))


def test_dam_stream_restart_adds_nothing_twice(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, rej, ckpt = (os.path.join(scratch, n) for n in ("out", "rej", "ckpt"))
    first = [("11/06/2022", "01:00", "N1", 1.0, "N"), ("11/06/2022", "01:00", "N1", 1.0, "N")]
    second = [("11/06/2022", "02:00", "N1", 2.0, "Y"), ("2022-11-06", "03:00", "N1", 3.0, "N")]
    drop(spark, first, DAM_REPORT, landing, "a", 1_000_000)
    stream = lambda: spark.readStream.schema(DAM_REPORT).option("maxFilesPerTrigger", 1).parquet(landing)
    hourly.start_dam_stream(stream(), out, rej, ckpt).awaitTermination()
    drop(spark, second, DAM_REPORT, landing, "b", 1_000_100)
    hourly.start_dam_stream(stream(), out, rej, ckpt).awaitTermination()
    hourly.start_dam_stream(stream(), out, rej, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in hourly.dam_stream_result(spark, out).collect())
    want = sorted(tuple(r) for r in dam_hourly(spark.createDataFrame(first + second, DAM_REPORT)).collect())
    assert got == want
    assert spark.read.parquet(rej).count() == 1


def test_rtm_stream_late_rows_revise_hours(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, rej, ckpt = (os.path.join(scratch, n) for n in ("out", "rej", "ckpt"))
    early = [("11/06/2022", 2, 1, "N1", 10.0, "N"), ("11/06/2022", 2, 2, "N1", None, "N")]
    late = [("11/06/2022", 2, 3, "N1", 20.0, "N"), ("11/06/2022", 3, 1, "N1", float("nan"), "N")]
    drop(spark, early, RTM_REPORT, landing, "a", 1_000_000)
    stream = lambda: spark.readStream.schema(RTM_REPORT).option("maxFilesPerTrigger", 1).parquet(landing)
    for q in hourly.start_rtm_stream(stream(), out, rej, ckpt):
        q.awaitTermination()
    assert [r.rtm for r in hourly.rtm_stream_result(spark, out).collect()] == [10.0]
    drop(spark, late, RTM_REPORT, landing, "b", 1_000_100)
    for q in hourly.start_rtm_stream(stream(), out, rej, ckpt):
        q.awaitTermination()
    got = sorted(tuple(r) for r in hourly.rtm_stream_result(spark, out).collect())
    want = sorted(tuple(r) for r in rtm_hourly(spark.createDataFrame(early + late, RTM_REPORT)).collect())
    assert got == want == [("N1", 0, 15.0, T(2022, 11, 6, 1))]
    # The hours' sums are in the table, not in the memory of the executors.
    assert not os.path.exists(os.path.join(ckpt, "hourly", "state"))


def test_arrivals_choice_on_arrival(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    schema = "file_key string, size_bytes long, modified_at timestamp"
    drop(spark, [("00012331/dam_20221105_b.csv", 1, T(2022, 11, 5, 10))], schema, landing, "a", 1_000_000)
    drop(spark, [("00012331/dam_20221105_a.csv", 1, T(2022, 11, 6, 10)),
                 ("00012331/dam_20221105_c.csv", 1, T(2022, 11, 6, 9)),
                 ("00012331/README.txt", 1, T(2022, 11, 6, 9))], schema, landing, "b", 1_000_100)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    arrivals.start_arrivals(stream, out, ckpt).awaitTermination()
    got = sorted((r.file_key, r.chosen_on_arrival, r.displaces_key) for r in spark.read.parquet(out).collect())
    assert got == [
        ("00012331/dam_20221105_a.csv", True, "00012331/dam_20221105_b.csv"),
        ("00012331/dam_20221105_b.csv", True, None),
        ("00012331/dam_20221105_c.csv", False, None),
    ]
