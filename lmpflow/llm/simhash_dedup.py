"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits and near copies differ in few of them. To find every
pair within `max_bits` without comparing all pairs, a fingerprint is cut into so
few segments that a near pair has one segment with at most one differing bit.
Each segment is indexed once for every bit with that bit left out, so that the
two segments share an entry; an equality join brings the pair together, and the
full distance is then checked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmpflow.llm.components import connected_components
from lmpflow.llm.staging import stage
from lmpflow.llm.words import pieces, utf8

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if more than half of the shingles' hashes have it. Fewer words
    than a shingle make one shingle; no words give 0.
    """
    digest = xxhash.xxh64_intdigest
    ones, total, words = np.zeros(64, np.int64), 0, []
    for piece in pieces(text.lower()):
        words += piece.split()
        n = len(words) - shingle_words + 1
        if n < 1:
            continue
        joined = b" ".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        spans = zip((ends - sizes)[:n].tolist(), ends[shingle_words - 1:].tolist(), strict=True)
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += n
        words = words[n:]
    if not total:
        return digest(b" ".join(words), HASH_SEED) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """`fingerprint` of a text column, as a signed long with the same bits."""

    @F.arrow_udf("long")
    def marks(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(text, shingle_words) for text in utf8(texts)), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return marks(text)


def near_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs `a` < `b` of distinct fingerprints within `max_bits` bits.

    `fingerprints` has one column of distinct longs. A pair may come twice.
    """
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    (mark,) = fingerprints.columns
    segments = F.array(*[
        F.struct(F.lit(i).alias("segment"), F.lit(stop - start).alias("width"), _bits(F.col(mark), start, stop).alias("bits"))
        for i, (start, stop) in enumerate(zip(edges, edges[1:], strict=False))
    ])
    cut = fingerprints.select(F.col(mark).alias("mark"), F.inline(segments))
    index = cut.select("mark", "segment", "bits", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("hole")).select(
        "mark", "segment", "hole", F.expr("bits & ~shiftleft(1L, hole)").alias("rest"), F.expr("shiftright(bits, hole) & 1").alias("bit")
    )
    a, b = index.alias("a"), index.alias("b")
    same_entry = (F.col("a.segment") == F.col("b.segment")) & (F.col("a.hole") == F.col("b.hole")) & (F.col("a.rest") == F.col("b.rest"))
    # Equal segments share the entries of all their bits; the first is enough.
    once = (F.col("a.hole") == 0) | (F.col("a.bit") != F.col("b.bit"))
    near = F.bit_count(F.col("a.mark").bitwiseXOR(F.col("b.mark"))) <= max_bits
    # Spark takes the index for as small as the fingerprints and would broadcast it.
    return a.join(b.hint("merge"), same_entry & (F.col("a.mark") < F.col("b.mark")) & once & near).select(
        F.col("a.mark").alias("a"), F.col("b.mark").alias("b")
    )


def _bits(value: Column, start: int, stop: int) -> Column:
    mask = (1 << (stop - start)) - 1
    shifted = F.shiftrightunsigned(value, start)
    return shifted if stop - start == 64 else shifted.bitwiseAND(F.lit(mask))


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Each document's fingerprint and its group of near copies.

    Returns `id_col`, `fingerprint` (long) and `component_id`, the smallest id
    that can be reached over links of at most `max_bits` bits, its own included.

    Texts that are null, empty or blank have fingerprint 0 and are linked like
    any other. Repeated rows come back as often as given. A row without an id
    links others but never names a group; a group of such rows only has a null
    `component_id`. An empty table gives no rows. Other columns are not read.
    """
    marks = stage(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("mark")), "fingerprints")
    # Exact copies meet here, in partial sums; only distinct fingerprints are compared.
    distinct = stage(marks.groupBy("mark").agg(F.min("id").alias("first")), "fingerprints")
    linked = connected_components(near_pairs(distinct.select("mark"), max_bits), "fingerprint-links")
    grouped = distinct.join(linked, distinct["mark"] == linked["node"], "left")
    grouped = stage(grouped.select("mark", "first", F.coalesce("component", "mark").alias("group")), "fingerprints")
    firsts = stage(grouped.groupBy("group").agg(F.min("first").alias("component_id")), "fingerprints")
    named = stage(grouped.join(firsts, "group").select("mark", "component_id"), "fingerprints")
    return marks.join(named, "mark").select(F.col("id").alias(id_col), F.col("mark").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """`docs` with one document of each group of near copies, that with the smallest id.

    All columns stay as they are. Rows that share an id are one document and
    stay or go together; rows without an id stay.
    """
    groups = simhash_groups(docs, id_col, text_col, **options)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_copy_id"))
    return docs.join(copies, docs[id_col] == copies["_copy_id"], "left_anti")
