"""Landing raw report rows partitioned by the month of the file date in their key.

Incremental jobs need the rows of a few chosen files at a time. Once the rows
sit in a table partitioned by `file_month`, a join with the chosen files on
(`file_month`, `file_key`) lets Spark prune every other partition at run time
(dynamic partition pruning), so a batch reads only the months it touches
instead of the whole history.

A task writes the rows of neighbouring files, so that it opens few of the
months' folders and there are about as many written files as tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lmpflow.functions.keys import file_date
from lmpflow.session import settled


def _file_months(keys: DataFrame) -> DataFrame:
    return keys.withColumn("file_month", F.trunc(file_date("file_key"), "month"))


def land_raw(raw: DataFrame, path: str) -> None:
    """Write raw rows partitioned by the month of their key's file date."""
    # A key is parsed once, not for each of its rows.
    months = settled(_file_months(raw.select("file_key").distinct()), "file-months")
    dated = raw.join(months, "file_key").repartitionByRange("file_month", "file_key")
    dated.write.mode("overwrite").partitionBy("file_month").parquet(path)


def read_landed(spark: SparkSession, path: str, raw_schema: T.StructType) -> DataFrame:
    """Landed rows; the schema is given because a feed may have no rows yet."""
    schema = T.StructType([*raw_schema.fields, T.StructField("file_month", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def rows_of_files(landed: DataFrame, chosen: DataFrame) -> DataFrame:
    """Landed rows of the chosen files, each with its file's delivery_day; the
    month in the join prunes partitions."""
    files = _file_months(chosen.select("file_key", "delivery_day"))
    return landed.join(files, ["file_month", "file_key"], "inner").drop("file_month")
