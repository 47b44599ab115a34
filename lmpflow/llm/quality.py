"""Document quality by ordinal regression on graded ratings.

One score per document, a weighted sum of hashed text features, is set against
ordered thresholds (a cumulative-link model): the chance that a document is
graded k or better is the logistic function of its score less threshold k. All
grades share the weights, so that every rating informs every threshold. The
model gives an expected grade and the chance of the top grades, for selection.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmpflow.llm.words import pieces, utf8

FEATURES = 1 << 20
MAX_RATINGS = 16_000
MIN_SHARE = 0.0025
KEEP_PROBABILITY = 0.5

_PREFIX_BYTES = 4
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_PROSE = bytes(b for b in range(256) if b > 127 or chr(b).isalnum() or chr(b) in " \t\r\n.,;:'\"-?!()")
#: Limits between the levels of a share: a share of repeats, capitals or symbols
#: is the feature of its level.
_LEVELS = np.array([0.02, 0.05, 0.1, 0.2, 0.4, 0.8])
_SHAPES = 3 * (len(_LEVELS) + 1)
_SHAPE_VALUE, _WORD_VALUE = 4.0, 0.5


def features(text: bytes) -> np.ndarray:
    """The distinct features of a text: first three shape levels (words equal to
    the one before, capitals, symbols), then hashed words and word beginnings."""
    found: set[bytes] = set()
    words = repeats = capitals = symbols = 0
    for piece in pieces(text):
        small = piece.lower()
        run = small.split()
        words += len(run)
        repeats += sum(map(eq, run, run[1:]))
        capitals += len(piece) - len(piece.translate(None, _CAPITALS))
        symbols += len(small.translate(None, _PROSE))
        found.update(small.translate(_WORD_BYTES).split())
    shares = np.array([repeats / max(words, 1), capitals / max(len(text), 1), symbols / max(len(text), 1)])
    shape = np.searchsorted(_LEVELS, shares, side="right") + np.arange(3) * (len(_LEVELS) + 1)
    found |= {b"^" + word[:_PREFIX_BYTES] for word in found}
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)) % np.uint64(FEATURES - _SHAPES)
    return np.concatenate([shape, np.unique(hashes.astype(np.int64)) + _SHAPES]).astype(np.int32)


def feature_values(names: np.ndarray) -> np.ndarray:
    """The lowest level of a share says nothing; the others weigh more than words."""
    return np.where(names >= _SHAPES, _WORD_VALUE, np.where(names % (len(_LEVELS) + 1) == 0, 0.0, _SHAPE_VALUE))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, text: bytes) -> float:
        at = features(text)
        return float((feature_values(at) * self.weights[at]).sum())

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the chance of grade 1 or better, of 2 or better, and so on."""
        return _sigmoid(scores[:, None] - self.thresholds)


def fit(documents: list[np.ndarray], grades: np.ndarray, steps: int = 200, rate: float = 0.3, shrink: float = 3e-4) -> GradeModel:
    """Fit weights and thresholds by gradient steps on the likelihood.

    Grades run from 0 without gaps. Words in less than a `MIN_SHARE` of the
    documents keep weight 0. Without documents every grade but the top one has
    a chance near 0.
    """
    top = int(grades.max()) if len(grades) else 2
    model = GradeModel(np.zeros(FEATURES), np.linspace(-2.0, -1.0, top) if len(grades) else np.full(top, -10.0))
    if not len(grades) or not top:
        return model
    sizes = [len(d) for d in documents]
    column, row = np.concatenate(documents), np.repeat(np.arange(len(documents)), sizes)
    common = np.bincount(column, minlength=FEATURES) >= max(MIN_SHARE * len(documents), 3)
    used = common[column] | (column < _SHAPES)
    names, column = np.unique(column[used], return_inverse=True)
    row = row[used]
    value = feature_values(names)
    weights, seen, seen_limits = np.zeros(len(names)), np.full(len(names), 1e-8), np.full(top, 1e-8)
    limits = model.thresholds
    # Rare grades count more, by the root of their rarity, or few toxic texts are lost among good ones.
    rarity = np.sqrt(len(grades) / np.bincount(grades))[grades]
    rarity /= rarity.mean()
    mean_weights, mean_limits = np.zeros(len(names)), np.zeros(top)
    for step in range(steps):
        scores = np.bincount(row, (value * weights)[column], len(grades))
        edges = np.concatenate([[-np.inf], limits, [np.inf]])
        below, above = _sigmoid(edges[grades + 1] - scores), _sigmoid(edges[grades] - scores)
        chance = np.maximum(below - above, 1e-12)
        slope_below, slope_above = rarity * below * (1 - below) / chance, rarity * above * (1 - above) / chance
        gradient = value * np.bincount(column, (slope_below - slope_above)[row], len(names)) / len(grades) + shrink * weights
        pull = np.bincount(grades, slope_above, top + 1)[1:] - np.bincount(grades, slope_below, top + 1)[:-1]
        seen += gradient**2
        seen_limits += (pull / len(grades)) ** 2
        weights -= rate * gradient / np.sqrt(seen)
        limits = np.sort(limits - rate * pull / len(grades) / np.sqrt(seen_limits))
        # Late steps still swing about the best fit; their mean does not.
        if 2 * step >= steps:
            mean_weights += weights / (steps - (steps + 1) // 2)
            mean_limits += limits / (steps - (steps + 1) // 2)
    model.weights[names], model.thresholds = mean_weights, mean_limits
    return model


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_ratings: int = MAX_RATINGS) -> GradeModel:
    """Fit the model on at most `max_ratings` rated documents, chosen by a hash of their id.

    `ratings` has `id_col` and `grade`, a whole number from 0 (worst); ratings
    without an id, grade or document are not used, repeated ones count again.
    """
    sample = ratings.where(F.col(id_col).isNotNull() & F.col("grade").isNotNull()).select(F.col(id_col).alias("rated"), "grade")
    sample = sample.orderBy(F.xxhash64("rated"), "rated", "grade").limit(max_ratings)

    @F.arrow_udf("array<int>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([features(text) for text in utf8(texts)], pa.list_(pa.int32()))

    # At most `max_ratings` rows of two numbers: small enough to send to every task.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rated = texts.join(F.broadcast(sample), F.col("id") == F.col("rated")).select("rated", "grade", found("text").alias("found"))
    table = rated.toArrow().sort_by([("rated", "ascending"), ("grade", "ascending")])
    rows = [chunk.values.to_numpy() for chunk in table["found"]]
    return fit(rows, table["grade"].to_numpy().astype(np.int64))


def grade(text: Column, model: GradeModel, least_grade: int | None = None) -> Column:
    """A struct of `expected_grade` and `tail_probability`, the chance of
    `least_grade` (the top grade if not given) or better."""
    tail = len(model.thresholds) if least_grade is None else least_grade

    @F.arrow_udf("struct<expected_grade:double,tail_probability:double>")
    def graded(texts: pa.Array) -> pa.Array:
        chances = model.at_least(np.fromiter(map(model.score, utf8(texts)), float, len(texts)))
        chosen = chances[:, tail - 1] if tail else np.ones(len(texts))
        return pa.StructArray.from_arrays([pa.array(chances.sum(1)), pa.array(chosen)], ["expected_grade", "tail_probability"])

    return graded(text)


def select_by_grade(docs: DataFrame, model: GradeModel, text_col: str = "text", keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """The documents likely to have the top grade, with `expected_grade` and `tail_probability`.

    Null and empty texts are graded by their shape alone. Repeated rows are
    graded alike. Columns of `docs` with the names of the two new ones are
    replaced. An empty table gives no rows.
    """
    own = [c for c in docs.columns if c.lower() not in ("expected_grade", "tail_probability")]
    graded = docs.select(*(docs[c] for c in own), grade(docs[text_col], model).alias("_graded"))
    return graded.where(F.col("_graded.tail_probability") >= keep_probability).select(*own, "_graded.*")
