"""Nearest neighbours by inner product along space-filling curves.

Vectors are projected to a few dimensions, shifted, and put in the order of a
Hilbert curve, several times with other projections. Neighbours tend to be near
each other in some of these orders. A query is compared, on the original
vectors, with everything within a reach of its places. The reach is measured:
for a few queries the true neighbours are found in full, and it is set so that
the wanted share of them would have been met. That also tells how many curves
compare the fewest rows: vectors in clusters gain from several, while for those
without structure one long stretch of a single curve is cheaper.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lmpflow.llm.ordered import with_running_total
from lmpflow.llm.staging import shuffle_partitions, stage

NEIGHBOURS = 20
CURVES = 4
WANTED_RECALL = 0.95
SAMPLE_QUERIES = 32

_DIMENSIONS, _BITS = 3, 20
#: Places of a curve that are searched together.
_BLOCK, _LEAST_BLOCK = 1 << 14, 1 << 10
_SEED = 11


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points with whole coordinates below 2**bits.

    From the finest cube up, each level's turn and mirror is undone (Skilling,
    2004); the bits of the coordinates, interleaved, are then a Gray code.
    """
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(axes)):
            mirrored = (axes[i] >> level & 1).astype(bool)
            swapped = np.where(mirrored, 0, (axes[0] ^ axes[i]) & low)
            axes[0] ^= np.where(mirrored, low, swapped)
            axes[i] ^= swapped
    key = np.zeros(len(points), np.int64)
    parity = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            key = key << 1 | parity
    return key


def _by_size(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows and the matrix of the vectors of each length."""
    sizes = pc.list_value_length(vectors).to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        own = vectors if len(rows) == len(vectors) else vectors.take(pa.array(rows))
        yield rows, own.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size)


def _turns(curve: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How a curve turns and shifts vectors of some length."""
    random = np.random.default_rng([_SEED, curve, size])
    turn = np.linalg.qr(random.standard_normal((size + 1, min(_DIMENSIONS, size + 1))))[0]
    return turn, random.uniform(0, 1, turn.shape[1])


def _places(curves: int, longest: float):
    """Each vector's key on each curve.

    A further component lifts all vectors to one length, so that a large inner
    product means a small distance.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _by_size(batch.column("vector")):
                vectors = vectors / longest
                lifted = np.column_stack([vectors, np.sqrt(np.maximum(1 - (vectors**2).sum(1), 0))])
                for curve in range(curves):
                    turn, shift = _turns(curve, vectors.shape[1])
                    # Projections lie in [-1, 1] and shifts in [0, 1].
                    cells = np.clip((lifted @ turn + 1 + shift) / 3 * (1 << _BITS), 0, (1 << _BITS) - 1)
                    yield pa.RecordBatch.from_pydict({
                        "curve": pa.array(np.full(len(rows), curve), pa.int32()), "size": pa.array(np.full(len(rows), vectors.shape[1]), pa.int32()),
                        "key": hilbert_keys(cells, _BITS), "id": batch.column("id").take(pa.array(rows)),
                    })

    return run


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The `k` nearest of `vectors` for each query, as (query id, id, score) columns."""
    for start in range(0, len(queries), 256):
        asked, own = queries[start:start + 256], query_ids[start:start + 256]
        scores = asked @ vectors.T
        scores[own[:, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(scores), -np.inf)
        # A product of matrices rounds by their shape. It only chooses, with room
        # for that; the scores themselves are summed the same way for every pair.
        room = 1e-9 * np.abs(least, where=np.isfinite(least), out=np.zeros(len(least))) + 1e-12
        row, column = np.nonzero((scores >= (least - room)[:, None]) & (scores > -np.inf))
        found = (asked[row] * vectors[column]).sum(1)
        order = np.lexsort((ids[column], -found, row))
        row, column, found = row[order], column[order], found[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield own[row[keep]], ids[column[keep]], found[keep]


def _scores(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(("query_id", "id", "score"), found, strict=True)))


_FOUND = "query_id long, id long, score double"


def _all_against(query_ids: np.ndarray, queries: list[np.ndarray], k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _by_size(batch.column("vector")):
                same = [i for i, query in enumerate(queries) if len(query) == vectors.shape[1]]
                if same:
                    yield from map(_scores, best(np.array([queries[i] for i in same]), query_ids[same], vectors, batch.column("id").to_numpy()[rows], k))

    return run


def _search(k: int):
    """Block after block: its vectors come first, then the queries near it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, held = None, defaultdict(list)
        for batch in batches:
            marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("curve", "block", "asks")]).astype(np.int64)
            cuts = np.flatnonzero(np.diff(marks, axis=1).any(0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if start == stop:
                    continue
                *block, asks = marks[:, start].tolist()
                if block != present:
                    present, held = block, defaultdict(list)
                part = batch.slice(start, stop - start)
                ids = part.column("id").to_numpy()
                for rows, vectors in _by_size(part.column("vector")):
                    own = held[vectors.shape[1]]
                    if not asks:
                        own.append((ids[rows], vectors))
                    elif own:
                        own[:] = [tuple(map(np.concatenate, zip(*own, strict=True)))] if len(own) > 1 else own
                        yield from map(_scores, best(vectors, ids[rows], own[0][1], own[0][0], k))

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    once = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS, curves: int = CURVES, wanted_recall: float = WANTED_RECALL) -> DataFrame:
    """The `k` vectors with the largest inner product for each query row.

    Returns `query_id`, `rank` from 1, `id_col` and `score`, the inner product of
    the original vectors in double precision; ties go to the smaller id. The
    search is approximate: about `wanted_recall` of the true neighbours are
    found, measured on `SAMPLE_QUERIES` queries against all rows.

    Vectors that are null, empty, zero, or hold null or non-finite numbers take no
    part, nor do rows without an id. Vectors of different lengths are never
    neighbours. Ids are whole numbers; rows that share one are never each other's
    neighbours. Fewer candidates than `k` are all returned. No queries or an empty
    table give no rows.
    """
    wide = F.transform(vector_col, lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    given = vectors.select(F.col(id_col).cast("long").alias("id"), wide.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    given = stage(given.where(F.col("id").isNotNull() & sound), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest, rows = given.agg(F.max(length), F.count("*")).first()
    parts = shuffle_partitions(given)
    block = min(max(rows // parts + 1, _LEAST_BLOCK), _BLOCK)

    keyed = given.mapInArrow(_places(curves, longest or 1.0), "curve int, size int, key long, id long").withColumn("one", F.lit(1))
    # Rows count from the start of the first curve; each curve has all vectors.
    order = with_running_total(keyed, ["curve", "size", "key", "id"], "one", "curve-order")
    places = stage(order.select("curve", (F.col("row") - F.col("curve") * F.lit(rows)).alias("row"), "id"), "curve-places")
    curves, reach = measured_reach(given, places, k, curves, wanted_recall, rows, block)

    located = places.where(F.col("curve") < curves).join(given, "id")
    near = F.sequence(F.floor(F.greatest(F.col("row") - reach, F.lit(0)) / block), F.floor(F.least(F.col("row") + reach, F.lit(max(rows - 1, 0))) / block))
    asks = located.where("is_query").select("curve", F.explode(near).alias("block"), F.lit(True).alias("asks"), "id", "vector")
    answers = located.select("curve", F.floor(F.col("row") / block).alias("block"), F.lit(False).alias("asks"), "id", "vector")
    part = F.pmod(F.col("curve") * F.lit(rows // block + 1) + F.col("block"), F.lit(parts)).cast("int")
    dealt = asks.union(answers).repartitionById(parts, part).sortWithinPartitions("curve", "block", "asks")
    return _ranked(dealt.mapInArrow(_search(k), _FOUND), k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def measured_reach(given: DataFrame, places: DataFrame, k: int, curves: int, wanted_recall: float, rows: int, block: int) -> tuple[int, int]:
    """How many curves to search, and how many places to each side of a query.

    For a fixed number of queries the true neighbours are found in full. With more
    curves a neighbour is nearer on one of them, but each is searched anew; the
    number that compares the fewest rows is taken.
    """
    sample = given.where("is_query").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).select("id", "vector").collect()
    if not sample:
        return 1, 0
    asked = np.array([row["id"] for row in sample])
    true = _ranked(given.mapInArrow(_all_against(asked, [np.array(row["vector"]) for row in sample], k), _FOUND), k).select("query_id", "id")
    here = places.where(F.col("id").isin(asked.tolist())).select(F.col("id").alias("query_id"), "curve", F.col("row").alias("query_row"))
    apart = true.join(places.select("id", "curve", "row"), "id").join(F.broadcast(here), ["query_id", "curve"])
    # At most `k` neighbours of each sampled query on each curve.
    found = apart.groupBy("query_id", "id", "curve").agg(F.min(F.abs(F.col("row") - F.col("query_row"))).alias("apart")).toArrow().sort_by([("query_id", "ascending"), ("id", "ascending"), ("curve", "ascending")])
    if not len(found):
        return 1, 0
    nearest = np.minimum.accumulate(found["apart"].to_numpy().reshape(-1, curves), axis=1)
    reaches = np.quantile(nearest, wanted_recall, axis=0, method="higher").astype(np.int64)
    compared = [(count * min(2 * int(reach) + block, rows), count, int(reach)) for count, reach in enumerate(reaches, 1)]
    return min(compared)[1:]
