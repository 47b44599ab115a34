import datetime as dt

import pytest
from pyspark.sql import functions as F

from lmpflow.functions.prices import exact_mean
from lmpflow.operators.choice import chosen_files, rows_of_chosen
from lmpflow.sources.objects import filesystem


@pytest.mark.parametrize("prices, mean", [
    ([1e13, 10.0], 5_000_000_000_005.0), ([4e-7, 4e-7], 4e-7), ([9e12, 9e12], 9e12), ([float("inf"), 1.0], float("inf")),
    ([26.62] * 4, 26.62), ([0.1, 0.2, 0.3, None], 0.2), ([5.5, -5.5], 0.0), ([None], None),
])
def test_no_price_is_left_out_or_rounded_away(spark, prices, mean):
    table = spark.createDataFrame([(p,) for p in prices], "price double").repartition(3)
    assert table.agg(exact_mean(F.col("price"))).first()[0] == mean


def test_raw_rows_are_not_shuffled_to_pick_files(spark, small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        listing = spark.read.parquet(f"{small}/report_files.parquet")
        raw = spark.read.parquet(f"{small}/dam_raw.parquet")
        plan = rows_of_chosen(raw, chosen_files(listing, "dam"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_object_store_names_of_spark_are_understood():
    assert type(filesystem("s3a://bucket/prices?region=us-east-1")[0]).__name__ == "S3FileSystem"
