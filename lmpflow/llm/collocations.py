"""Fixed phrases of each language, found from stripes of next words.

A stripe belongs to a phrase and counts the words that follow it. Blocks of
documents make stripes of their own, and these are merged by adding up equal
entries. A merged stripe gives the longer phrases, the totals that each is scored
by, and the most frequent extension, which tells phrases that only occur inside
a longer one.

Stripes are made for one phrase length after the other. A phrase is as frequent
as each part of it at most, so only phrases whose parts are frequent are counted.
A stripe is kept as its entries, so that no task has to hold the whole stripe of
a very common word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lmpflow.llm.staging import stage
from lmpflow.llm.words import pieces, utf8

LONGEST = 5
LEAST_COUNT = 100
MOST_PHRASES = 2000

#: Words that a task holds at a time.
_BLOCK_WORDS = 1 << 22
#: `.,;:!?` and the control characters from line feed to carriage return end a
#: passage; only spaces and tabs part words.
_TABLE = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))
_BREAK, _NOTHING = 0, 1

_ENTRIES = "block long, lang string, item int, word string, left long, right long, count long, places binary"
_ARROW = pa.schema([
    ("block", pa.int64()), ("lang", pa.string()), ("item", pa.int32()), ("word", pa.string()),
    ("left", pa.int64()), ("right", pa.int64()), ("count", pa.int64()), ("places", pa.binary()),
])


def _pack(places: np.ndarray, items: np.ndarray) -> bytes:
    """Two columns of small numbers as byte planes, most of which compress to nothing."""
    steps = np.diff(places.astype("<i4"), prepend=np.int32(0))
    return np.stack([steps, items.astype("<i4")]).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, items = np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<i4").reshape(2, -1)
    return np.cumsum(steps), items


def _table(rows: int, **columns) -> pa.Table:
    return pa.Table.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _ARROW], schema=_ARROW)


class _Words:
    """The words of one language in a block, numbered, in their order."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers |= {b"\n": _BREAK, b"": _NOTHING}
        self.runs: list[np.ndarray] = []

    def add(self, text: bytes) -> int:
        count = 0
        for piece in pieces(text + b"\n"):
            parted = piece.lower().translate(_TABLE).replace(b"\n", b" \n ").split(b" ")
            run = np.fromiter(map(self.numbers.__getitem__, parted), np.int32, len(parted))
            self.runs.append(run[run != _NOTHING])
            count += len(run)
        return count

    def entries(self, block: int, lang: str) -> Iterator[pa.Table]:
        """A row for each word with its count, and one with the place of every word."""
        marks = np.concatenate(self.runs)
        places = np.flatnonzero(marks != _BREAK)
        counts = np.bincount(marks, minlength=len(self.numbers))[2:]
        words = pa.array(list(self.numbers)[2:], pa.binary()).cast(pa.string())
        yield _table(len(words), block=np.full(len(words), block), lang=[lang] * len(words), item=np.arange(2, len(words) + 2), word=words, count=counts)
        yield _table(1, block=[block], lang=[lang], places=[_pack(places, marks[places])])


def _word_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, held, langs = TaskContext.get().partitionId() << 32, 0, defaultdict(_Words)

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal block, held
        for lang, words in langs.items():
            for table in words.entries(block, lang):
                yield from table.to_batches(1 << 16)
            block += 1
        langs.clear()
        held = 0

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch.column("text")), strict=True):
            held += langs[lang].add(text)
            if held >= _BLOCK_WORDS:
                yield from flush()
    yield from flush()


def _longer_entries(block: pa.Table, known: pa.Table) -> pa.Table:
    """From frequent phrases of a block to the entries of their stripes.

    Two frequent phrases that start a word apart overlap in all but one word and
    make one of a word more: the left one is its beginning, and the last word of
    the right one is the next word.
    """
    if not len(block) or not len(known):
        return _table(0)
    places, items = _unpack(block["places"][0].as_py())
    names = np.full(int(items.max(initial=0)) + 1, -1)
    names[known["item"].to_numpy()] = known["id"].to_numpy()
    marks = names[items]
    places, marks = places[marks >= 0], marks[marks >= 0]
    joined = np.flatnonzero(np.diff(places) == 1)
    left, right, places = marks[joined], marks[joined + 1], places[joined]
    if not len(joined):
        return _table(0)
    order = np.lexsort((right, left))
    new = np.concatenate([[True], (np.diff(left[order]) != 0) | (np.diff(right[order]) != 0)])
    items = np.empty(len(order), np.int64)
    items[order] = np.cumsum(new) - 1
    firsts = order[new]
    number = block["block"][0].as_py()
    entries = _table(
        len(firsts), block=np.full(len(firsts), number), item=np.arange(len(firsts)), left=left[firsts], right=right[firsts], count=np.bincount(items)
    )
    return pa.concat_tables([entries, _table(1, block=[number], places=[_pack(places, items)])])


def _score(count: Column, total: Column, heads: Column, tails: Column) -> Column:
    """The cut with the lowest score, as a struct of `score`, `k`, `l` and `r`.

    Products take up to 38 digits, so whole numbers stay exact.
    """
    wide = "decimal(19,0)"
    amount = (count * 1000).cast(wide) * total.cast(wide)

    def cut(pair: Column, k: Column) -> Column:
        parts = pair["heads"].cast(wide) * pair["tails"].cast(wide)
        # What is left of a division is taken off first, so that the quotient is whole.
        return F.struct(((amount - amount % parts) / parts).cast("long").alias("score"), k.alias("k"), pair["heads"].alias("l"), pair["tails"].alias("r"))

    return F.array_min(F.transform(F.arrays_zip(heads.alias("heads"), tails.alias("tails")), cut))


def phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """All phrases of 2 to `longest` words that occur `least_count` times or more in a language.

    A-Z are lower-cased; phrases do not reach across `.,;:!?` or line ends. Returns
    `lang`, `phrase` (its words joined by spaces), `length`, `a` (its
    occurrences), `l` and `r` (those of its two parts, cut where they belong
    together least), `n` (all words of the language), `score` (1000 * a * n / (l * r),
    rounded down) and `inside` (whether it only occurs inside a longer one).

    A null language is `und`. Null, empty and blank texts have no words;
    repeated rows count again. An empty table gives no rows. Other columns are
    not read.
    """
    given = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    level, keys = stage(given.mapInArrow(_word_entries, _ENTRIES), "stripes-1"), ["lang", "word"]
    totals = level.groupBy("lang").agg(F.sum("count").alias("n"))
    found: list[DataFrame] = []
    for length in range(1, longest + 1):
        entries = level.where("places is null").withColumn("entry", F.monotonically_increasing_id())
        same = Window.partitionBy(*keys)
        # Merged entries are named by the first of them, which stands for the phrase.
        merged = entries.select("block", "item", "entry", "lang", "word", "left", "right", F.sum("count").over(same).alias("a"), F.min("entry").over(same).alias("id"))
        merged = stage(merged.where(F.col("a") >= least_count), f"frequent-{length}")
        named = merged.where("entry = id")
        if length == 1:
            none = F.array().cast("array<long>")
            named = named.select("id", "lang", "word", "left", "right", "a", F.col("word").alias("phrase"), none.alias("heads"), none.alias("tails"))
        else:
            left = found[-1].select(F.col("id").alias("left"), "lang", F.col("phrase").alias("head"), F.concat("heads", F.array("a")).alias("heads"))
            right = found[-1].select(F.col("id").alias("right"), "word", F.concat(F.array("a"), "tails").alias("tails"))
            named = named.select("id", "left", "right", "a").join(left, "left").join(right, "right").withColumn("phrase", F.concat_ws(" ", "head", "word")).drop("head")
        found.append(stage(named, f"phrases-{length}"))
        if length < longest:
            known = merged.select(F.col("block").alias("of"), "item", "id")
            blocks = level.where("places is not null").select("block", "places")
            level = stage(blocks.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(_longer_entries, _ENTRIES), f"stripes-{length + 1}")
            keys = ["left", "right"]

    scored = []
    for i, own in enumerate(found[1:], 1):
        own = own.select("lang", "phrase", F.lit(i + 1).alias("length"), "a", "heads", "tails", "id")
        if i + 1 < len(found):
            # An extension by one word is at least as frequent as any longer one.
            longer = found[i + 1].select(F.explode(F.array("left", "right")).alias("part"), F.col("a").alias("most"))
            longer = longer.groupBy("part").agg(F.max("most").alias("most"))
            own = own.join(longer, own["id"] == longer["part"], "left").withColumn("inside", F.coalesce(F.col("most") >= F.col("a"), F.lit(False))).drop("part", "most")
        else:
            own = own.withColumn("inside", F.lit(False))
        scored.append(own)
    # One row for each language.
    every = reduce(DataFrame.unionByName, scored).join(totals, "lang")
    cut = _score(F.col("a"), F.col("n"), F.col("heads"), F.col("tails"))
    return every.withColumn("cut", cut).select("lang", "phrase", "length", "a", "cut.l", "cut.r", "n", "cut.score", "inside")


def collocations(docs: DataFrame, most: int = MOST_PHRASES, **options) -> DataFrame:
    """The `most` highest-scoring phrases of each language, without those that only occur inside a longer one.

    Columns as `phrases` gives them and `rank` from 1. Ties go to the more
    frequent phrase, then by code point.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases(docs, **options).where("not inside").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).drop("inside")
