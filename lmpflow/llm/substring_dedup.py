"""Removal of passages that repeat anywhere in a corpus.

Every window of `window` consecutive words gets a Rabin-Karp hash. Tasks pack
the hashes of many documents by hash range, so that Spark moves a few large rows
instead of one per window; each range counts its hashes and names the windows
that start earlier elsewhere. These go back to their documents, where
overlapping windows merge into maximal intervals of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmpflow.llm.staging import shuffle_partitions
from lmpflow.llm.words import hash_words, utf8

WINDOW_WORDS = 20

_BASE = 0x9E3779B97F4A7C15
_CHUNK_WINDOWS = 1 << 20
_PACKED = "part int, id long, text string, hashes binary, ids binary, starts binary"
_PACKED_ARROW = pa.schema([
    ("part", pa.int32()), ("id", pa.int64()), ("text", pa.string()),
    ("hashes", pa.binary()), ("ids", pa.binary()), ("starts", pa.binary()),
])


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of all windows of a sequence of word hashes."""
    n = len(words) - window + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out, power = np.zeros(n, np.uint64), 1
    for i in range(window - 1, -1, -1):
        out += words[i:i + n] * np.uint64(power)
        power = power * _BASE % (1 << 64)
    # The low bits of such a sum are weak; mix them with the high ones.
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def pack(values: np.ndarray) -> bytes:
    """Integers as differences, split into byte planes: shuffle compression then
    drops the planes that are nearly all zero."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return ((steps << 1) ^ (steps >> 63)).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
    return np.cumsum((steps >> np.uint64(1)).view(np.int64) ^ -(steps & np.uint64(1)).view(np.int64))


def later_copies(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows have an equal one that starts earlier; rows may be in any order."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    repeated = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    repeated = repeated[np.lexsort((starts[repeated], ids[repeated], hashes[repeated]))]
    found = hashes[repeated]
    new = np.concatenate([[True], found[1:] != found[:-1]])[:len(found)]
    first = repeated[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(found) else repeated
    later = (ids[repeated] != ids[first]) | (starts[repeated] != starts[first])
    out = np.zeros(len(hashes), bool)
    out[repeated[later]] = True
    return out


def _rows(part: Iterable[int], hashes: Iterable, ids: Iterable, starts: Iterable) -> pa.RecordBatch:
    part = list(part)
    nothing = [None] * len(part)
    columns = [part, nothing, nothing, list(hashes), list(ids), list(starts)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PACKED_ARROW, strict=True)], schema=_PACKED_ARROW)


def _by_part(parts: np.ndarray, hashes: np.ndarray | None, ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """One packed row for each part; without hashes the rows are finished removals."""
    order = np.argsort(parts, kind="stable")
    names, cuts = np.unique(parts[order], return_index=True)
    groups = np.split(order, cuts[1:]) if len(names) else []
    return _rows(
        names.tolist(),
        [None if hashes is None else hashes[g].tobytes() for g in groups],
        [pack(ids[g]) for g in groups],
        [pack(starts[g]) for g in groups],
    )


def _pack_windows(window: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            sizes = [len(h) for _, h in held]
            hashes = np.concatenate([h for _, h in held])
            ids = np.repeat(np.array([i for i, _ in held], np.int64), sizes)
            starts = np.concatenate([np.arange(n) for n in sizes])
            # Of windows that repeat within the chunk only the first needs comparing.
            later = later_copies(hashes, ids, starts)
            if later.any():
                yield _by_part(part_of(ids[later], parts), None, ids[later], starts[later])
            hashes, ids, starts = hashes[~later], ids[~later], starts[~later]
            yield _by_part((hashes % np.uint64(parts)).astype(np.int64), hashes, ids, starts)

        held, count = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                found = window_hashes(hash_words(text), window)
                if len(found):
                    held.append((doc, found))
                    count += len(found)
                if count >= _CHUNK_WINDOWS:
                    yield from flush()
                    held, count = [], 0
        if held:
            yield from flush()

    return run


def part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part of each id; equal to `pmod(xxhash64(id), parts)` in Spark."""
    unique, index = np.unique(ids, return_inverse=True)
    raw = unique.astype("<i8").tobytes()
    marks = np.fromiter((xxhash.xxh64_intdigest(raw[i:i + 8], 42) for i in range(0, len(raw), 8)), np.uint64, len(unique))
    return np.mod(marks.view(np.int64), parts)[index]


def _count_windows(parts: int):
    """Within one hash range: names the windows that start earlier elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, starts = [], [], []
        for batch in batches:
            packed = batch.column("hashes").is_valid()
            yield batch.filter(pc.invert(packed))
            for h, i, s in zip(*(batch.filter(packed).column(name).to_pylist() for name in ("hashes", "ids", "starts")), strict=True):
                hashes.append(np.frombuffer(h, np.uint64))
                ids.append(unpack(i))
                starts.append(unpack(s).astype(np.uint32))
        if hashes:
            hashes, ids, starts = np.concatenate(hashes), np.concatenate(ids), np.concatenate(starts)
            later = later_copies(hashes, ids, starts)
            yield _by_part(part_of(ids[later], parts), None, ids[later], starts[later])

    return run


def intervals(starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows merged into maximal intervals [from, to) of words."""
    starts = np.unique(starts)
    new = np.concatenate([[True], np.diff(starts) > window])[:len(starts)]
    return starts[new], starts[np.concatenate([new[1:], [True]])[:len(starts)]] + window


_RESULT = "id long, n_words long, removed array<struct<start:long,stop:long>>, kept_text string"
_RESULT_ARROW = pa.schema([
    ("id", pa.int64()), ("n_words", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept_text", pa.large_string()),
])


def _remove(window: int):
    """The removals of a part come before its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, ready = [], [], False
        for batch in batches:
            rows = []
            for doc, text, i, s in zip(batch.column("id").to_pylist(), utf8(batch.column("text")), batch.column("ids").to_pylist(), batch.column("starts").to_pylist(), strict=True):
                if i is not None:
                    ids.append(unpack(i))
                    starts.append(unpack(s).astype(np.uint32))
                    continue
                if not ready:
                    ids = np.concatenate(ids) if ids else np.empty(0, np.int64)
                    starts = np.concatenate(starts) if starts else np.empty(0, np.uint32)
                    order = np.argsort(ids, kind="stable")
                    ids, starts, ready = ids[order], starts[order], True
                own = slice(0, 0) if doc is None else slice(*np.searchsorted(ids, [doc, doc + 1]))
                lo, hi = intervals(starts[own].astype(np.int64), window)
                words, at, kept = text.split(), 0, []
                for a, b in zip(lo.tolist(), hi.tolist(), strict=True):
                    kept += words[at:a]
                    at = b
                kept += words[at:]
                spans = [{"start": a, "stop": min(b, len(words))} for a, b in zip(lo.tolist(), hi.tolist(), strict=True)]
                rows.append((doc, len(words), spans, b" ".join(kept).decode()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RESULT_ARROW, strict=True)], schema=_RESULT_ARROW)

    return run


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Cut each word that lies in a window of `window` words seen earlier in the corpus.

    Earlier means a smaller id, or the same document at an earlier word. Windows
    are compared as given, not after removals, by a 64-bit hash. Returns
    `id_col` (a whole number), `n_words`, `removed` (maximal intervals of word
    positions, from 0, end excluded) and `kept_text` (the other words, each
    joined to the next by one space).

    Null, empty and short texts have no window and lose nothing. Rows that share
    an id are one document: equal windows at the same position do not remove
    each other. Rows without an id are kept whole and remove nothing. An empty
    table gives no rows. Other columns are not read.
    """
    parts = shuffle_partitions(docs)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    windows = texts.where("id is not null").mapInArrow(_pack_windows(window, parts), _PACKED)
    removals = windows.repartitionById(parts, "part").mapInArrow(_count_windows(parts), _PACKED)
    own = F.pmod(F.coalesce(F.xxhash64("id"), F.lit(0)), F.lit(parts)).cast("int")
    nothing = F.lit(None).cast("binary")
    waiting = texts.select(own.alias("part"), "id", "text", nothing.alias("hashes"), nothing.alias("ids"), nothing.alias("starts"))
    together = removals.union(waiting).repartitionById(parts, "part").sortWithinPartitions(F.col("ids").isNull())
    return together.mapInArrow(_remove(window), _RESULT).withColumnRenamed("id", id_col)
