"""Mixes sources to target weights without sorting documents.

Each document has a fixed pseudo-random number. A source's budget becomes a
limit on that number: documents below it are taken. A histogram of words by
source and range of numbers shows in which range the budget runs out; only that
range is divided further, until one document is left in it.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lmpflow.llm.staging import stage
from lmpflow.llm.words import pieces, utf8

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2

_BITS = 63
_STEP = 7


def count_words(text: Column) -> Column:
    """The number of words of a text; null has none."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([sum(len(piece.split()) for piece in pieces(text)) for text in utf8(texts)], pa.int64())

    return counted(text)


def _source_key(source: Column) -> Column:
    """Sources as strings that are never null and sort by code point, null last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("~"))


def _number(id_col: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - _BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Share out `share` times all words among the sources by weight.

    `sizes` has `key` and `source_size`, a row for each source. The weights go to
    the sources in order and repeat. No target exceeds `most` times its source;
    what is over goes to the others by weight. Returns `target` as well.
    """
    order = Window.orderBy("key")
    weighed = sizes.select(
        "*",
        F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(most)).alias("cap"),
    )
    # In the order in which sources reach their caps: what each unit of weight
    # gets if all before are full. The largest such level fills the budget.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    earlier, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    return weighed.select("*", level.alias("level")).select(
        "key", "source_size", F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target")
    )


def mix_plan(sizes: DataFrame, **options) -> DataFrame:
    """For each source its target and how to reach it.

    `sizes` has `key`, `size` and `number` of every document. Returns `key`,
    `source_size`, `target`, `copies` (times that each document is taken) and
    `limit` (documents with a smaller number are taken once more).
    """
    totals = stage(sizes.groupBy("key").agg(F.sum("size").alias("source_size")), "mix-sources")
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stage(source_targets(totals, **options).withColumn("copies", full), "mix-targets")
    left = targets.select("key", (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"))

    limits, rows, shift = [], sizes.where("size > 0"), _BITS
    while shift > 0:
        shift -= _STEP
        ranges = rows.groupBy("key", F.shiftright("number", shift).alias("range")).agg(
            F.sum("size").alias("words"), F.min("number").alias("first"), F.max("number").alias("last")
        )
        running = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
        summed = ranges.withColumn("before", F.sum("words").over(running) - F.col("words")).join(left, "key")
        edge = summed.where("before <= left and left < before + words")
        edge = stage(edge.select("key", "range", "first", "last", "words", (F.col("left") - F.col("before")).alias("left")), "mix-edge")
        # The last document is taken if that brings the source nearer to its target.
        limits.append(edge.where("first = last").select("key", (F.col("first") + (F.col("left") * 2 >= F.col("words")).cast("long")).alias("limit")))
        open_edge = edge.where("first < last")
        if open_edge.isEmpty():
            break
        inside = open_edge.select(F.col("key").alias("_key"), "range")
        rows = stage(rows.join(inside, (rows["key"] == inside["_key"]) & (F.shiftright("number", shift) == inside["range"])).select("key", "size", "number"), "mix-range")
        left = open_edge.select("key", "left")
    found = reduce(DataFrame.union, limits)
    # Without an edge the budget covers the whole source, or there is nothing to take.
    whole = F.when(F.col("source_size") > 0, F.lit((1 << 63) - 1)).otherwise(0)
    return stage(targets.join(found, "key", "left").withColumn("limit", F.coalesce("limit", whole)), "mix-plan")


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return stage(docs.select(
        F.col(id_col).alias("id"), _source_key(F.col(source_col)).alias("key"), count_words(F.col(text_col)).alias("size"), _number(F.col(id_col)).alias("number")
    ), "mix-sizes")


def _copies(number: Column) -> Column:
    return F.col("copies") + (number < F.col("limit")).cast("long")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """How often the mix takes each document.

    Returns `id_col`, `size` (words), `source_size`, `target` (words that the
    source should give) and `copies`. Documents are chosen by a hash of their
    id, so that reruns agree and a larger budget only adds documents. A source's
    words miss its target by at most half of one document.

    A null source is a source of its own, the last in order. Null and blank
    texts have size 0. Rows that share an id (or have none) are taken or left
    together. An empty table gives no rows. Other columns are not read.
    """
    sizes = _measured(docs, id_col, text_col, source_col)
    return sizes.join(mix_plan(sizes, **options), "key").select(
        F.col("id").alias(id_col), "size", "source_size", "target", _copies(F.col("number")).alias("copies")
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The rows of `docs` that the mix takes, each as often as it is taken.

    Null sources, null texts, rows that share an id and empty tables are treated
    as by `mix_sources`. All columns stay, whatever their names.
    """
    plan = mix_plan(_measured(docs, id_col, text_col, source_col), **options)
    joined = docs.join(plan, _source_key(docs[source_col]) == plan["key"])
    times = plan["copies"] + (_number(docs[id_col]) < plan["limit"]).cast("long")
    return joined.select(*(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias("copy of a row")).drop("copy of a row")
