"""The incremental ingest on hand-built report rows."""

import datetime as dt
import os

from lmpflow.schemas import LISTING
from lmpflow.streaming.ingest import ingest_batch, land_feeds, touched_rows

KEY = "file_key string, line_no int, DeliveryDate string"
RAW = {
    "dam": f"{KEY}, HourEnding string, SettlementPoint string, SettlementPointPrice double, DSTFlag string",
    "as": f"{KEY}, HourEnding string, AncillaryType string, MCPC double, DSTFlag string",
    "rtm": f"{KEY}, DeliveryHour int, DeliveryInterval int, SettlementPointName string, SettlementPointPrice double, DSTFlag string",
}


def test_late_rows_of_a_later_batch_complete_the_mean(spark, tmp_path):
    first, second = "00012301/rtm_20240102_a.csv", "00012301/rtm_20240103_a.csv"
    rows = [
        (first, 1, "01/02/2024", 24, 1, "HUB", 15.0, "N"),
        (first, 2, "01/02/2024", 23, 1, "HUB", 7.0, "N"),
        (second, 1, "01/02/2024", 24, 2, "HUB", 45.0, "N"),
        (second, 2, "01/03/2024", 1, 1, "HUB", 60.0, "N"),
    ]
    raws = {feed: spark.createDataFrame(rows if feed == "rtm" else [], schema) for feed, schema in RAW.items()}
    published, state = str(tmp_path / "published"), str(tmp_path / "state")
    landed = land_feeds(raws, state)
    for epoch, key in [(0, first), (1, second), (1, second)]:
        batch = spark.createDataFrame([(key, 1, dt.datetime(2024, 1, 4))], LISTING)
        ingest_batch(spark, batch, epoch, landed, published, state)
    found = touched_rows(spark, published, state).orderBy("output_key", "line_no").collect()
    assert [row["price"] for row in found] == [7.0, 30.0, 60.0]


def test_landed_rows_lie_in_a_folder_for_each_month(spark, tmp_path):
    keys = [f"00012301/rtm_2024{month:02d}{day:02d}_a.csv" for month in (1, 2) for day in range(1, 29)]
    rows = [(key, 1, "01/02/2024", 24, 1, "HUB", 15.0, "N") for key in keys]
    landed = land_feeds({"rtm": spark.createDataFrame(rows, RAW["rtm"]).repartition(5)}, str(tmp_path))
    assert len([name for name in os.listdir(tmp_path / "landed" / "rtm") if "=" in name]) == 2
    assert landed["rtm"].count() == len(keys)
