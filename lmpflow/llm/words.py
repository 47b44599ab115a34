"""Words of a text, as the corpus operators count them.

A word is a run of characters other than the space and the control characters
tab to carriage return. `bytes.split()` cuts at exactly those six bytes, and
`bytes.lower()` changes A-Z only, so working on UTF-8 bytes keeps both rules
without a regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: The same rule as a regular expression, for Spark's own functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PIECE_BYTES = 1 << 22


def utf8(column: pa.Array) -> Iterator[bytes]:
    """Each text of an Arrow string column as UTF-8 bytes; null as no bytes."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def pieces(data: bytes, size: int = _PIECE_BYTES) -> Iterator[bytes]:
    """A text in pieces of about `size` bytes, cut at white space only."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + size) if start + size < len(data) else None
        stop = cut.start() if cut else len(data)
        yield data[start:stop]
        start = stop


def in_runs(texts: Iterable[str], size: int = _PIECE_BYTES) -> Iterator[list[str]]:
    """Texts in lists of about `size` characters, so that their words fit in memory together."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= size:
            yield run
            run, held = [], 0
    if run:
        yield run


def hash_words(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order."""
    digest = xxhash.xxh64_intdigest
    runs = [np.fromiter(map(digest, words), np.uint64, len(words)) for words in map(bytes.split, pieces(data))]
    return np.concatenate(runs) if runs else np.empty(0, np.uint64)
