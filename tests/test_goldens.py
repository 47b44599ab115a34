"""Hand-worked examples of the feed transforms, file choice and merge.

Rows are built in the test and cover the repeated autumn hour, hour 24,
negative prices, kept duplicates, missing values, NaN and malformed text.
"""

from __future__ import annotations

import datetime as dt

from lmpflow.operators.choice import manifest
from lmpflow.operators.feeds import as_hourly, dam_hourly, rtm_hourly
from lmpflow.operators.validate import quarantine
from lmpflow.schemas import AS_REPORT, DAM_REPORT, RTM_REPORT

T = dt.datetime
NAN = float("nan")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dam_hourly(spark):
    raw = spark.createDataFrame(
        [
            ("11/06/2022", "01:00", "HB_NORTH", 21.5, "N"),
            ("11/06/2022", "02:00", "HB_NORTH", 20.25, "N"),
            ("11/06/2022", "02:00", "HB_NORTH", 19.75, "Y"),
            ("11/06/2022", "24:00", "HB_NORTH", 30.0, "N"),
            ("11/06/2022", "01:00", "HB_WEST", -2.5, "N"),
            ("11/06/2022", "01:00", "HB_WEST", -2.5, "N"),
            ("11/06/2022", "02:00", "HB_WEST", None, "N"),
            ("11/06/2022", "03:00", None, 18.0, "N"),
            (None, "04:00", "HB_WEST", 17.0, "N"),
            ("11/6/2022", "05:00", "HB_WEST ", 16.0, "N"),
            ("11/06/2022", "06:00", "HB_WEST", NAN, "N"),
            ("2022-11-06", "07:00", "HB_WEST", 15.0, "N"),
            ("11/06/2022", "25:00", "HB_WEST", 15.0, "N"),
            ("11/06/2022", "08:00", "HB_WEST", 15.0, "X"),
        ],
        DAM_REPORT,
    )
    assert rows(dam_hourly(raw)) == sorted(
        [
            (T(2022, 11, 6, 0), "HB_NORTH", 21.5, 0),
            (T(2022, 11, 6, 1), "HB_NORTH", 20.25, 0),
            (T(2022, 11, 6, 1), "HB_NORTH", 19.75, 1),
            (T(2022, 11, 6, 23), "HB_NORTH", 30.0, 0),
            (T(2022, 11, 6, 0), "HB_WEST", -2.5, 0),
            (T(2022, 11, 6, 0), "HB_WEST", -2.5, 0),
            (T(2022, 11, 6, 4), "HB_WEST ", 16.0, 0),
        ]
    )
    rejected = sorted(r.reason for r in quarantine(raw, "dam").collect())
    assert rejected == ["bad_date", "bad_flag", "bad_hour"]


def test_dam_hourly_ignores_session_time_zone(spark):
    raw = spark.createDataFrame([("03/13/2022", "03:00", "N1", 1.0, "N")], DAM_REPORT)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        got = rows(dam_hourly(raw))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(T(2022, 3, 13, 2), "N1", 1.0, 0)]


def test_as_hourly_completeness_per_day(spark):
    data = [
        ("11/06/2022", "02:00", "REGUP", 4.0, "N"),
        ("11/06/2022", "02:00", "REGUP", 6.0, "N"),
        ("11/06/2022", "02:00", "REGDN", 2.0, "N"),
        ("11/06/2022", "02:00", "RRS", 3.0, "N"),
        ("11/06/2022", "02:00", "NSPIN", 1.0, "N"),
        ("11/06/2022", "02:00", "REGUP", 7.0, "Y"),
        ("11/07/2022", "01:00", "REGUP", 8.0, "N"),
        ("11/07/2022", "01:00", "REGDN", 2.5, "N"),
        ("11/07/2022", "01:00", "RRS", 3.5, "N"),
        ("11/07/2022", "01:00", "NSPIN", 1.5, "N"),
        ("11/07/2022", "01:00", "EXTRA", 9.0, "N"),
        ("11/07/2022", "02:00", "REGUP", 8.0, "N"),
        ("11/07/2022", "02:00", "REGDN", 2.5, "N"),
        ("11/07/2022", "02:00", "RRS", 3.5, "N"),
        ("11/07/2022", "02:00", "NSPIN", 1.5, "N"),
        ("11/08/2022", "24:00", "REGUP", 5.5, "N"),
        ("11/08/2022", "24:00", "REGDN", 2.25, "N"),
        ("11/08/2022", "24:00", "RRS", 4.0, "N"),
        ("11/08/2022", "24:00", "NSPIN", None, "N"),
        ("11/08/2022", None, "NSPIN", 3.0, "N"),
    ]
    raw = spark.createDataFrame(data, AS_REPORT)
    assert rows(as_hourly(raw)) == sorted(
        [
            (T(2022, 11, 6, 1), 0, 5.0, 2.0, 3.0, 1.0),
            (T(2022, 11, 7, 0), 0, 8.0, 2.5, 3.5, 1.5),
            (T(2022, 11, 8, 23), 0, 5.5, 2.25, 4.0, None),
        ]
    )


def test_as_hourly_scope_by_file(spark):
    # The late row for the 6th sits in the file of the 7th: it is judged
    # against the 7th's products, so it is dropped there.
    data = [
        ("d7", "11/07/2022", "01:00", "REGUP", 8.0, "N"),
        ("d7", "11/07/2022", "01:00", "EXTRA", 9.0, "N"),
        ("d7", "11/06/2022", "05:00", "REGUP", 1.0, "N"),
    ]
    raw = spark.createDataFrame(data, "delivery_day string, " + AS_REPORT.simpleString()[7:-1].replace(":", " "))
    got = rows(as_hourly(raw, scope=["delivery_day"]))
    assert got == [("d7", T(2022, 11, 7, 0), 0, 8.0, None, None, None)]


def test_rtm_hourly(spark):
    data = [
        ("11/06/2022", 2, 1, "HB_NORTH", 10.0, "N"),
        ("11/06/2022", 2, 2, "HB_NORTH", 20.0, "N"),
        ("11/06/2022", 2, 3, "HB_NORTH", 30.0, "N"),
        ("11/06/2022", 2, 4, "HB_NORTH", 40.0, "N"),
        ("11/06/2022", 2, 1, "HB_NORTH", 50.0, "Y"),
        ("11/06/2022", 24, 1, "HB_WEST", -4.0, "N"),
        ("11/06/2022", 24, 2, "HB_WEST", NAN, "N"),
        ("11/06/2022", 24, 3, "HB_WEST", 1.0, "N"),
        ("11/06/2022", 5, 1, "HB_WEST", None, "N"),
        ("11/06/2022", 6, 1, None, 12.0, "N"),
        ("11/06/2022", 7, None, "HB_WEST", 3.0, "N"),
        ("11/6/2022", 7, 2, "HB_WEST", 5.0, "N"),
    ]
    raw = spark.createDataFrame(data, RTM_REPORT)
    assert rows(rtm_hourly(raw)) == sorted(
        [
            ("HB_NORTH", 0, 25.0, T(2022, 11, 6, 1)),
            ("HB_NORTH", 1, 50.0, T(2022, 11, 6, 1)),
            ("HB_WEST", 0, -1.5, T(2022, 11, 6, 23)),
            ("HB_WEST", 0, 4.0, T(2022, 11, 6, 6)),
        ]
    )


def test_rtm_mean_is_exact(spark):
    data = [("10/02/2022", 10, i + 1, "N1", p, "N") for i, p in enumerate([26.61, 26.63, 26.62, 26.62])]
    got = rtm_hourly(spark.createDataFrame(data, RTM_REPORT)).collect()[0].rtm
    assert got == 26.62


def test_file_choice(spark):
    listing = spark.createDataFrame(
        [
            ("00012331/dam_20221105_a.csv", 1, T(2022, 11, 5)),
            ("00012331/dam_20221105_b.zip", 1, T(2022, 11, 5)),
            ("00012331/rpt.00012331.0000.20221231.1200.prices.zip", 1, T(2022, 12, 31)),
            ("00012331/rpt.00012331.0000.20220101.x_20240228_y.zip", 1, T(2024, 2, 28)),
            ("00012331/notes.txt", 1, T(2022, 1, 1)),
            ("00012331/dam_20221301_x.csv", 1, T(2022, 1, 1)),
            ("00012331/rpt.a.b.latest.x.zip", 1, T(2022, 1, 1)),
            ("00012331/_SUCCESS", 0, T(2022, 1, 1)),
        ],
        "file_key string, size_bytes long, modified_at timestamp",
    )
    got = {r.file_key: (r.delivery_day, r.chosen, r.readable) for r in manifest(listing).collect()}
    assert got["00012331/dam_20221105_a.csv"] == (dt.date(2022, 11, 6), True, True)
    assert got["00012331/dam_20221105_b.zip"] == (dt.date(2022, 11, 6), False, True)
    assert got["00012331/rpt.00012331.0000.20221231.1200.prices.zip"] == (dt.date(2023, 1, 1), True, True)
    assert got["00012331/rpt.00012331.0000.20220101.x_20240228_y.zip"] == (dt.date(2024, 2, 29), True, True)
    assert got["00012331/notes.txt"] == (None, False, False)
    assert got["00012331/dam_20221301_x.csv"] == (None, False, True)
    assert got["00012331/rpt.a.b.latest.x.zip"] == (None, False, True)
    assert got["00012331/_SUCCESS"] == (None, False, False)


def test_keys(spark):
    from lmpflow.functions.keys import output_key
    from lmpflow.plans.published import parse_output_key

    df = spark.createDataFrame([("HB_NORTH ", T(2022, 3, 1, 5))], "node string, date timestamp_ntz")
    key = df.select(output_key("dam", "node").alias("output_key")).collect()[0].output_key
    assert key == "actuals/dam/ercot/HB_NORTH /2022/HB_NORTH _dam_202203.csv.gz"
    parsed = parse_output_key(spark.createDataFrame([(key,), ("junk/key.csv.gz",)], "output_key string")).collect()
    by_key = {r.output_key: r for r in parsed}
    assert by_key[key].well_formed and by_key[key].month == 3 and by_key[key].node == "HB_NORTH "
    assert not by_key["junk/key.csv.gz"].well_formed


def test_hub_copies_consistency(spark):
    from lmpflow.plans.published import hub_copies_consistency
    from lmpflow.schemas import AS_HUBS

    def key(hub, curve="spin"):
        return f"actuals/{curve}/ercot/{hub}/2022/{hub}_{curve}_202211.csv.gz"

    rows = [(key(h), 1, T(2022, 11, 6, 0), 3.0, 0) for h in AS_HUBS]
    rows += [(key(h), 2, T(2022, 11, 6, 1), 4.0, 0) for h in AS_HUBS if h != "ANCSVCS_HB_PAN"]
    rows += [(key("ANCSVCS_HB_PAN"), 2, T(2022, 11, 6, 1), None, 0)]
    rows += [("actuals/dam/ercot/N1/2022/N1_dam_202211.csv.gz", 1, T(2022, 11, 6, 1), 4.0, 0)]
    cols = "output_key string, line_no int, date timestamp_ntz, price double, repeated_hour_flag int"
    got = {
        (r.curve, r.date, r.price, r.hubs, tuple(r.missing_hubs))
        for r in hub_copies_consistency(spark.createDataFrame(rows, cols)).collect()
    }
    others = tuple(sorted(h for h in AS_HUBS if h != "ANCSVCS_HB_PAN"))
    assert got == {
        ("spin", T(2022, 11, 6, 1), 4.0, 4, ("ANCSVCS_HB_PAN",)),
        ("spin", T(2022, 11, 6, 1), None, 1, others),
    }


def test_node_price_volatility(spark):
    from lmpflow.plans.analytics import node_price_volatility

    rows = [("N1", 0, 10.0, T(2022, 11, 6, 0)), ("N1", 0, 14.0, T(2022, 11, 6, 1)), ("N2", 0, 5.0, T(2022, 11, 6, 3))]
    rtm = spark.createDataFrame(rows, "node string, repeated_hour_flag int, rtm double, date timestamp_ntz")
    got = {r.node: r for r in node_price_volatility(rtm).collect()}
    assert (got["N1"].hours, got["N1"].price_range) == (2, 4.0)
    assert abs(got["N1"].stddev - 2.8284271247461903) < 1e-12
    assert got["N2"].stddev is None and got["N2"].day == dt.date(2022, 11, 6)
