"""Finds benchmark passages in documents.

Every run of `window` words of a benchmark item is a pattern. One Aho-Corasick
automaton over word numbers holds them all and reads each document once,
whatever the number of patterns. Matches come back as positions in the original
text. A benchmark too large for one automaton is cut into several.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmpflow.llm.words import pieces, utf8

WINDOW_WORDS = 10
#: Benchmark text for one automaton; its patterns take some hundred times that.
AUTOMATON_BYTES = 1 << 20

#: Keeps ASCII digits, small letters and all bytes beyond ASCII; the rest parts words.
_TABLE = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_FOUND = "struct<n_words:bigint,n_hit:bigint,passages:array<struct<start:bigint,stop:bigint>>,items:array<string>>"


def normal_words(text: bytes) -> Iterator[list[bytes]]:
    """Runs of lower-cased words: ASCII letters, digits and everything beyond ASCII."""
    for piece in pieces(text):
        yield piece.lower().translate(_TABLE).split()


class PassageFinder:
    """The automaton of a list of (item id, text) pairs."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        patterns: dict[tuple[int, ...], set[str]] = defaultdict(set)
        self.numbers: dict[bytes, int] = {}
        for item, text in items:
            words = [w for run in normal_words((text or "").encode()) for w in run]
            marks = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            for start in range(max(len(marks) - window, 0) + 1 if marks else 0):
                patterns[marks[start:start + window]].update([item] if item is not None else [])
        self.longest = max(map(len, patterns), default=0)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for marks, names in patterns.items():
            self.automaton.add_word(marks, (len(marks), frozenset(names)))
        if patterns:
            self.automaton.make_automaton()

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, the merged hit intervals of words, and the items found."""
        count, spans, items, tail = 0, [], set(), ()
        for run in normal_words(text):
            marks = tail + tuple(map(self.numbers.get, run, repeat(0)))
            first = count - len(tail)
            count += len(run)
            if not self.longest:
                continue
            for end, (length, names) in self.automaton.iter(marks):
                spans.append((first + end + 1 - length, first + end + 1))
                items |= names
            tail = marks[max(len(marks) - self.longest + 1, 0):]
        merged: list[tuple[int, int]] = []
        for start, stop in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
            else:
                merged.append((start, stop))
        return count, merged, items


def _passages(items: list[tuple[str | None, str | None]], window: int):
    @F.arrow_udf(_FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = PassageFinder(items, window)
        for texts in batches:
            rows = []
            for text in utf8(texts):
                count, spans, names = finder.find(text)
                places = []
                if spans:
                    at = np.array([m.span() for m in _WORD.finditer(text.decode())])
                    places = [{"start": at[a, 0], "stop": at[b - 1, 1]} for a, b in spans]
                rows.append({"n_words": count, "n_hit": sum(b - a for a, b in spans), "passages": places, "items": sorted(names)})
            yield pa.array(rows, _ARROW)

    return found


_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("passages", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("items", pa.list_(pa.string())),
])


def _merge(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Passages of several automata as one list of separate ones, with their words."""
    rows = []
    for text, spans in zip(utf8(texts), passages.to_pylist(), strict=True):
        merged: list[dict] = []
        for span in sorted(spans, key=lambda s: s["start"]):
            if merged and span["start"] <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(span["stop"], merged[-1]["stop"])
            else:
                merged.append(span)
        whole = text.decode() if merged else ""
        rows.append({"n_hit": sum(len(_WORD.findall(whole[s["start"]:s["stop"]])) for s in merged), "passages": merged})
    return pa.array(rows, pa.struct([_ARROW.field("n_hit"), _ARROW.field("passages")]))


def benchmark_passages(text: Column, benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES) -> Column:
    """A struct of what a text holds of a benchmark.

    `n_words`; `n_hit`, the words inside any run of `window` words (or inside a
    whole shorter item) that an item has too; `passages`, their places in the
    original text in characters; `items`, the ids of those items as strings, in
    order. Null and empty texts have none, and null and empty items match
    nothing. Items without an id hit words but are not listed; repeated items
    are listed once.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // automaton_bytes + 1
    found = []
    for part in range(parts):
        # About `automaton_bytes` of text at a time reach the driver and the tasks.
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        found.append(_passages([tuple(row) for row in own], window)(text))
    if parts == 1:
        return found[0]
    merge = F.arrow_udf(_merge, "struct<n_hit:bigint,passages:array<struct<start:bigint,stop:bigint>>>")
    merged = merge(text, F.concat(*(f["passages"] for f in found)))
    names = F.array_sort(F.array_distinct(F.concat(*(f["items"] for f in found))))
    return F.struct(found[0]["n_words"].alias("n_words"), merged["n_hit"].alias("n_hit"), merged["passages"].alias("passages"), names.alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """`docs` without the documents that hold a benchmark passage; all columns stay.

    Null and empty texts stay, as do repeated rows. An empty benchmark drops nothing.
    """
    return docs.where(benchmark_passages(docs[text_col], benchmark, **options)["n_hit"] == 0)
