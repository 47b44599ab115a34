"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmpflow.llm.staging import stage


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """The component of every linked node, named by its smallest node.

    `links` has two columns of one orderable type; direction, repeats and links
    of a node with itself do not matter. Returns `node` and `component`, a row
    for each node that has a link to another; no links give no rows.

    Every round points each node's larger neighbours, then its smaller ones, at
    the smallest node around it. Links never multiply, long chains shorten by
    half or better, and the rounds end when every link leads to a smallest node.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low")
    edges = stage(edges.distinct(), name)
    before = None
    while True:
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        around = both.groupBy("node").agg(F.min("low").alias("least"))
        around = around.select(F.col("node").alias("centre"), F.least("node", "least").alias("least"))
        larger = edges.join(around, edges["low"] == around["centre"])
        edges = larger.select("node", F.col("least").alias("low")).distinct()

        least = edges.groupBy("node").agg(F.min("low").alias("least"))
        least = least.select(F.col("node").alias("centre"), "least")
        smaller = edges.join(least, edges["node"] == least["centre"])
        hooked = smaller.select(F.col("low").alias("node"), F.col("least").alias("low")).where("node > low")
        edges = stage(hooked.union(least.select("centre", "least")).distinct(), name)

        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if mark == before:
            smallest = edges.select(F.col("low").alias("node"), "low").distinct()
            return edges.union(smallest).select("node", F.col("low").alias("component"))
        before = mark
