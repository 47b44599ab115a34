"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmpflow.llm.ordered import with_running_total
from lmpflow.llm.staging import stage

SHARDS = 8


def balanced_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """Deal documents, in the order of their ids, to shards of equal byte size.

    A document's size is its UTF-8 bytes plus one for the end mark; null counts
    as empty. Sizes are summed over the whole order from the totals of its
    ranges, and the sum is cut at equal targets, so that a shard is off its
    target by at most one document. A document that straddles a cut goes to the
    side that holds its middle.

    Returns `id_col`, `size`, `text_crc32` (of the UTF-8 text), `shard` from 0
    and `slot`, the place in the shard, from 0 without gaps. Rows without an id
    come first, repeated rows each get a slot, and an empty table gives no rows.
    Other columns are not read. A document larger than a target can leave a
    shard empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("crc"))
    placed = stage(with_running_total(sized, ["id"], "size", "shard-order"), "shard-sizes")
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = F.col("before") + F.col("size") / 2
    sharded = placed.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    firsts = sharded.groupBy("shard").agg(F.min("row").alias("first_row")).withColumnRenamed("shard", "of")
    # One row for each shard.
    return sharded.join(F.broadcast(firsts), sharded["shard"] == firsts["of"]).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> None:
    """Write `docs`, all columns, as Parquet with a folder `shard=N` for each shard.

    Ids must be unique here, for each document is matched with its shard by id. A
    column `shard` of `docs` is replaced. Null texts are kept as they are, and an
    empty table gives an empty folder.
    """
    plan = balanced_shards(docs, id_col, text_col, shards)
    own = [docs[c] for c in docs.columns if c.lower() != "shard"]
    docs.join(plan, docs[id_col].eqNullSafe(plan[id_col])).select(*own, plan["shard"]).write.partitionBy("shard").parquet(path)
