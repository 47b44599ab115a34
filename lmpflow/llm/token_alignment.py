"""Alignment of the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
the text falls into groups, and the tokens of a group are linked. How many
documents link two tokens tells how well they match.

Equal texts are brought together first, by the full text, so that each is cut
and aligned once and counts as often as it occurs. Texts are handled in blocks:
a block sends each link between two ids once, gets back how many documents have
it, and sums that up for its texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmpflow.llm.byte_pairs import BytePairs
from lmpflow.llm.staging import stage
from lmpflow.llm.words import in_runs

#: Links that a task holds at a time.
_BLOCK_LINKS = 1 << 21
#: Words kept before the older ones go, unless they are met again.
_CACHED_UNITS = 200_000
_KEPT_LENGTH = 64
#: A space that comes after anything but white space parts the words of both tokenizers.
_BORDER = re.compile(r"(?<=\S) ")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

_MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_ALIGNED = f"block long, copies long, a int, b int, key binary, {_MEASURES}, links binary, times binary"
_ARROW = pa.schema([
    ("block", pa.int64()), ("copies", pa.int64()), ("a", pa.int32()), ("b", pa.int32()), ("key", pa.binary()),
    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
    ("links", pa.binary()), ("times", pa.binary()),
])


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Aligner:
    """Aligned groups of a text, put together from those of its words.

    No token of either tokenizer reaches across a space after a word, so words
    are cut and aligned by themselves, and those that recur are kept.
    """

    def __init__(self, byte_level: str, piece_model: bytes):
        # Words are kept with their groups, not a second time with their ids.
        self.pairs = BytePairs(byte_level, special_tokens=False, kept=0)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.piece_bytes = [self._bytes_of(self.pieces.id_to_piece(i)) for i in range(self.pieces.vocab_size())]
        self.sizes = [np.array(list(map(len, side))) for side in (self.pairs.vocabulary.bytes_of, self.piece_bytes)]
        most = max(map(len, self.sizes))
        self.names = [[f"{i}{mark}" for i in range(most)] for mark in (",", "|", ";")]
        self.units: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    @staticmethod
    def _bytes_of(piece: str) -> bytes:
        byte = _BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def learn(self, texts: Iterable[list[str]]) -> dict[str, tuple | None]:
        """Align the words that are new; those too long to be kept are returned.

        A word gives its ids on each side, groups, groups as text, and the links
        as numbers, or None where the two sides' bytes differ.
        """
        if len(self.units) > _CACHED_UNITS:
            self.older, self.units = self.units, {}
        unmet = set(chain.from_iterable(texts)).difference(self.units)
        again = {unit: self.older[unit] for unit in unmet if unit in self.older}
        self.units.update(again)
        fresh = list(unmet.difference(again))
        # The library gives an empty text no piece for the space before it.
        theirs = [ids or [self.pieces.piece_to_id("▁")] for ids in self.pieces.encode(fresh, num_threads=1)]
        ours = list(self.pairs.encode(" " + unit for unit in fresh))
        spelled = [b"".join(map(self.piece_bytes.__getitem__, ids)) for ids in theirs]
        sound = [i for i, unit in enumerate(fresh) if spelled[i] == f" {unit}".encode()]
        found = dict.fromkeys(fresh)
        if sound:
            a = [np.frombuffer(ours[i], "<u4") for i in sound]
            found.update(zip((fresh[i] for i in sound), self._align(a, [theirs[i] for i in sound]), strict=True))
        long = {unit: found.pop(unit) for unit in fresh if len(unit) > _KEPT_LENGTH}
        self.units.update(found)
        return long

    def _align(self, ours: list[np.ndarray], theirs: list[list[int]]) -> Iterator[tuple]:
        """Groups of many words at once; both sides of a word have the same bytes."""
        n_a, n_b = np.array(list(map(len, ours))), np.array(list(map(len, theirs)))
        a, b = np.concatenate(ours).astype(np.int64), np.fromiter(chain.from_iterable(theirs), np.int64, n_b.sum())
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        of_a, of_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        in_a, in_b = np.bincount(of_a), np.bincount(of_b)
        # Every token of one side with every one of the other side's in its group.
        partners = in_b[of_a]
        first = (np.cumsum(in_b) - in_b)[of_a]
        links = np.repeat(a, partners) << 32 | b[np.repeat(first, partners) + _spread(partners)]
        last_a = np.cumsum(n_a) - 1
        link_cuts = np.cumsum(partners)[last_a]
        group_cuts = of_a[last_a] + 1

        # The groups as text: each token with the mark after it.
        order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
        marks = np.concatenate([np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)])
        marks[np.cumsum(in_a) - 1] = 1
        marks[len(a) + np.cumsum(in_b) - 1] = 2
        told = [self.names[mark][i] for mark, i in zip(marks[order].tolist(), np.concatenate([a, b])[order].tolist(), strict=True)]
        cuts = np.cumsum(n_a + n_b)
        data, at, link, group = links.tobytes(), 0, 0, 0
        for count_a, count_b, stop, next_link, next_group in zip(n_a.tolist(), n_b.tolist(), cuts.tolist(), link_cuts.tolist(), group_cuts.tolist(), strict=True):
            yield count_a, count_b, next_group - group, "".join(told[at:stop]), data[8 * link:8 * next_link]
            at, link, group = stop, next_link, next_group


@lru_cache(maxsize=1)
def _aligner(byte_level: str, piece_model: bytes) -> Aligner:
    """One for each Python worker, which keeps it from task to task."""
    return Aligner(byte_level, piece_model)


def _table(rows: int, **columns) -> pa.Table:
    return pa.Table.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _ARROW], schema=_ARROW)


def _align_texts(byte_level: str, piece_model: bytes):
    """Align distinct texts, and list each block's links between two ids once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block = _aligner(byte_level, piece_model), TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        links: list[np.ndarray] = []
        copies: list[int] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal rows, links, copies, held, block
            if rows:
                sizes = np.array([len(x) for x in links])
                names, numbers = np.unique(np.concatenate(links), return_inverse=True)
                # The same id pair of the same text becomes one entry and its repeats.
                entries, times = np.unique(np.repeat(np.arange(len(rows)), sizes) << 32 | numbers, return_counts=True)
                of, numbers = entries >> 32, entries & 0xFFFFFFFF
                documents = np.bincount(numbers, np.array(copies)[of], len(names)).astype(np.int64)
                yield from _table(len(names), block=np.full(len(names), block), copies=documents, a=names >> 32, b=names & 0xFFFFFFFF).to_batches(1 << 16)
                cuts = np.searchsorted(of, np.arange(1, len(rows)))
                columns = dict(zip(("key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), map(list, zip(*rows, strict=True)), strict=True))
                columns["links"] = [x.astype("<u4").tobytes() for x in np.split(numbers, cuts)]
                columns["times"] = [x.astype("<u4").tobytes() for x in np.split(times, cuts)]
                yield from _table(len(rows), block=np.full(len(rows), block), **columns).to_batches()
            rows, links, copies, held, block = [], [], [], 0, block + 1

        for batch in batches:
            others = iter(zip(batch.column("key").to_pylist(), batch.column("copies").to_pylist(), strict=True))
            for texts in in_runs(batch.column("text").to_pylist()):
                parted = [_BORDER.split(text) for text in texts]
                long = own.learn(parted)
                for units, (key, times) in zip(parted, others, strict=False):
                    found = [long[unit] if unit in long else own.units[unit] for unit in units]
                    if None in found:
                        rows.append((key, 0, 0, 0, 0, ""))
                        links.append(np.empty(0, np.int64))
                    else:
                        a, b, groups, told, linked = zip(*found, strict=True)
                        pairs = np.frombuffer(b"".join(linked), np.int64)
                        rows.append((key, sum(a), sum(b), sum(groups), len(pairs), hashlib.sha256("".join(told)[:-1].encode()).hexdigest()))
                        links.append(pairs)
                    copies.append(times)
                    held += len(links[-1])
                    if held >= _BLOCK_LINKS:
                        yield from flush()
        yield from flush()

    return run


_SUMMED = f"key binary, {_MEASURES}, n_best long, count_sum long"


def _sum_links(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """The measures of a block's texts from the counts of its links, which come by their ids."""
    names = counts["a"].to_numpy().astype(np.int64) << 32 | counts["b"].to_numpy()
    order = np.argsort(names)
    documents, best = counts["documents"].to_numpy()[order], counts["best"].to_numpy()[order]
    n_best, count_sum = [], []
    for linked, times in zip(texts["links"], texts["times"], strict=True):
        at, often = np.frombuffer(linked.as_buffer(), "<u4"), np.frombuffer(times.as_buffer(), "<u4").astype(np.int64)
        n_best.append(int(often[best[at]].sum()) if len(at) else 0)
        count_sum.append(int((documents[at] * often).sum()) if len(at) else 0)
    kept = texts.select(["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align a byte-level tokenizer (A) with a piece tokenizer (B) on every text.

    Both read a text with a space before it; strings of special tokens are plain
    text. Returns two tables. The first has, for each document, `id_col`, `n_a`
    and `n_b` (tokens), `n_groups`, `n_links` (pairs of tokens that share a
    group), `n_best` (links between ids that no other partner of the A id beats),
    `count_sum` (the documents that have a link, over all links) and
    `groups_sha256`, a digest of the groups written as `a1,a2|b1;a3|b2`. The second
    has each linked pair of ids `a` and `b`, `documents`, and `best`.

    Null and empty texts, and those that a tokenizer does not give back byte by
    byte, have no tokens: their numbers are 0 and the digest is empty. Repeated
    rows count again. Empty tables give no rows. Other columns are not read.
    """
    with open(byte_level_file, encoding="utf-8") as source:
        byte_level = source.read()
    with open(piece_file, "rb") as source:
        piece_model = source.read()
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = named.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    # A digest stands for the text when the measures go back to the documents.
    keyed = texts.select("text", "copies", _digest("text").alias("key"))
    aligned = stage(keyed.mapInArrow(_align_texts(byte_level, piece_model), _ALIGNED), "aligned-texts")

    own = aligned.where("a is not null").select("block", "a", "b", "copies")
    linked = own.groupBy("a", "b").agg(F.sum("copies").alias("documents"))
    linked = stage(linked, "linked-ids")
    top = linked.groupBy("a").agg(F.max("documents").alias("most")).withColumnRenamed("a", "of")
    # One row for each id of a vocabulary.
    linked = linked.join(F.broadcast(top), linked["a"] == top["of"]).select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))

    counts = own.select(F.col("block").alias("of"), "a", "b").join(linked, ["a", "b"])
    rows = aligned.where("key is not null").select("block", "key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times")
    summed = stage(rows.groupBy("block").cogroup(counts.groupBy("of")).applyInArrow(_sum_links, _SUMMED), "text-measures")

    filled = named.where("text <> ''").select("id", _digest("text").alias("of")).join(summed, F.col("of") == F.col("key")).drop("of", "key")
    zeros = [F.lit(0).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links")]
    empty = named.where("text = ''").select("id", *zeros, F.lit("").alias("groups_sha256"), zeros[0].alias("n_best"), zeros[0].alias("count_sum"))
    return filled.unionByName(empty).withColumnRenamed("id", id_col), linked


def _digest(text: str):
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))

