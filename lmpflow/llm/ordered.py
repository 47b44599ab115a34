"""Global order without a global sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lmpflow.llm.staging import shuffle_partitions, stage


def with_running_total(df: DataFrame, order: list[Column | str], amount: str, name: str) -> DataFrame:
    """`df` in the given order with `row` (rows before) and `before` (sum of `amount` before).

    Rows are dealt to tasks by range and sorted there. Each range's totals are
    summed once, and a range starts where those before it end. Rows that tie in
    `order` keep the order in which they were read, so that a key held by many
    rows still spreads over tasks.
    """
    read = df.withColumn("_read", F.monotonically_increasing_id())
    ranged = read.repartitionByRange(shuffle_partitions(df), *order, "_read").sortWithinPartitions(*order, "_read")
    placed = stage(ranged.drop("_read").withColumn("_place", F.monotonically_increasing_id()), name)
    # The upper bits of the place are the range, the lower 33 its row.
    placed = placed.withColumns({"_range": F.shiftright("_place", 33), "_row": F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))})
    totals = placed.groupBy("_range").agg(F.count("*").alias("_rows"), F.sum(amount).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("_range").alias("_of"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first_row"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_first_sum"),
    )
    within = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    # One row for each range, and there are as many as shuffle partitions.
    return summed.join(F.broadcast(starts), summed["_range"] == starts["_of"]).select(
        *df.columns, (F.col("_first_row") + F.col("_row")).alias("row"), (F.col("_first_sum") + F.col("_within")).alias("before")
    )
