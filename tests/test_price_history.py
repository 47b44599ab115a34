import datetime as dt
import itertools
import random
import statistics

from pyspark.sql import functions as F

from lmpflow.plans import forecast, valuation, versions

HOURLY = "node string, date timestamp_ntz, repeated_hour_flag int, price double"


def hours(day, count):
    return [dt.datetime(2022, 11, day, h) for h in range(count)]


def test_best_trade_equals_search_over_all_pairs(spark):
    random.seed(1)
    rows = [(n, t, 0, float(random.randrange(-20, 60))) for n in "ab" for d in (5, 7) for t in hours(d, 24) if random.random() < 0.7]
    # The repeated hour comes right after the first 01:00; falling prices give a loss; one hour gives nothing.
    rows += [("dst", dt.datetime(2022, 11, 6, 1), 1, 9.0), ("dst", dt.datetime(2022, 11, 6, 1), 0, 2.0), ("dst", dt.datetime(2022, 11, 6, 2), 0, 1.0)]
    rows += [("down", dt.datetime(2022, 11, 6, h), 0, 10.0 - h * h) for h in range(3)] + [("one", dt.datetime(2022, 11, 6, 3), 0, 5.0)]
    found = {(r.node, r.day): r for r in valuation.battery_arbitrage(spark.createDataFrame(rows, HOURLY)).collect()}
    groups = {}
    for node, t, flag, price in sorted(rows):
        groups.setdefault((node, t.date()), []).append(price)
    best = {k: max(b - a for a, b in itertools.combinations(v, 2)) for k, v in groups.items() if len(v) > 1}
    assert {k: r.gain for k, r in found.items()} == best
    assert all(r.gain == r.sell_price - r.buy_price for r in found.values())
    assert found["dst", dt.date(2022, 11, 6)].gain == 7.0 and found["down", dt.date(2022, 11, 6)].gain == -1.0


def test_basis_against_the_hub(spark):
    hub = [3.0, 5.0, 4.0, 10.0]
    rows = [("HUB", t, 0, p) for t, p in zip(hours(1, 4), hub, strict=True)]
    rows += [("n", t, 0, 2 * p + 1) for t, p in zip(hours(1, 4), hub, strict=True)] + [("n", dt.datetime(2022, 11, 1, 9), 0, 99.0), ("one", hours(1, 1)[0], 0, 1.0)]
    found = {r.node: r for r in valuation.hub_basis_risk(spark.createDataFrame(rows, HOURLY), "HUB").collect()}
    basis = [p + 1 for p in hub]
    assert set(found) == {"n", "one"}
    row = found["n"]
    assert (row.year, row.month, row.hours) == (2022, 11, 4)
    assert abs(row.mean_basis - statistics.mean(basis)) < 1e-9 and abs(row.basis_stddev - statistics.stdev(basis)) < 1e-9 and abs(row.hedge_ratio - 2) < 1e-9
    assert (found["one"].hours, found["one"].basis_stddev, found["one"].hedge_ratio) == (1, None, None)


def test_versions_do_not_depend_on_the_order_of_files(spark):
    times = {f"f{i}": dt.datetime(2022, 1, 1, i // 2) for i in range(6)}
    prices = {"f0": 1.0, "f1": 10.0, "f2": 12.0, "f3": 10.0, "f4": 12.0, "f5": 10.0, "unlisted": 7.0}
    raw = spark.createDataFrame(
        [(k, line, "01/01/2022", "05:00", "n", p + line - 1, "N") for k, p in prices.items() for line in (0, 1)],
        "file_key string, line_no int, DeliveryDate string, HourEnding string, SettlementPoint string, SettlementPointPrice double, DSTFlag string",
    )
    listing = spark.createDataFrame(list(times.items()), "file_key string, modified_at timestamp")
    # Files at the same instant give one price, that of the larger key: always 10.
    whole = versions.price_versions(versions.observations(raw, listing)).collect()
    assert [(r.price, r.known_to, r.source_key) for r in whole] == [(10.0, None, "f1")]
    one_by_one = listing.where("file_key in ('f1', 'f2', 'f4')")
    for order in (["f4", "f1", "f2", "f1"], ["f2", "f4", "f1"]):
        state = versions.observations(raw.where("false"), listing)
        for key in order:
            state = versions.merge_observations(state, versions.observations(raw.where(F.col("file_key") == key), one_by_one))
        rows = sorted(versions.price_versions(state).collect(), key=lambda r: r.known_from)
        assert [(r.price, r.source_key) for r in rows] == [(10.0, "f1"), (12.0, "f2")]
        assert rows[0].known_to == rows[1].known_from and rows[1].known_to is None


def test_last_version_is_the_latest_price(spark, small):
    from lmpflow.plans.analytics import run_latest_price_upsert

    last = versions.run_price_versions(spark, small).where("known_to is null").select("node", "date", "repeated_hour_flag", "price")
    latest = run_latest_price_upsert(spark, small).select("node", "date", "repeated_hour_flag", "price")
    assert last.count() == latest.count() and last.exceptAll(latest).count() == 0


def test_forecast_beats_the_day_before_and_ignores_the_future(spark, medium):
    found = forecast.run_rtm_price_forecast(spark, medium).toPandas()
    assert found.forecast.notna().all() and not found.duplicated(["node", "date", "repeated_hour_flag"]).any()
    known = found[found.previous.notna()]
    assert (known.forecast - known.actual).abs().median() <= 0.75 * (known.previous - known.actual).abs().median()

    start = dt.datetime(2022, 3, 1)
    rtm = [(n, start + dt.timedelta(hours=h), 0, 10.0 + h % 7) for n in "ab" for h in range(24 * 20)] + [("new", start + dt.timedelta(days=19), 0, 4.0)]
    dam = [(n, t, f, p - 2) for n, t, f, p in rtm if n == "a"]
    cut = start + dt.timedelta(days=19)
    changed = [(n, t, f, p + 1000 if t >= cut else p) for n, t, f, p in rtm]
    made = [
        {(r.node, r.date): r.forecast for r in forecast.rtm_price_forecast(spark.createDataFrame(rows, HOURLY.replace("price", "rtm")), spark.createDataFrame(dam, HOURLY)).collect()}
        for rows in (rtm, changed)
    ]
    assert len(made[0]) == 2 * 48 + 1
    assert all(made[0][k] == made[1][k] for k in made[0] if k[1] < cut + dt.timedelta(days=1))
