"""Token ids in binary files with a fixed number of bits per id.

A file is made of blocks of `BLOCK_IDS` ids, each id in the fewest bits that the
vocabulary needs and each block a whole number of bytes. After them come the
offset of every block, the id and first token of every document, and a trailer
with their counts. Numpy unpacks a block at once, and any document can be read
without those before it.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lmpflow.llm.staging import shuffle_partitions, stage
from lmpflow.llm.words import pieces, utf8
from lmpflow.sources.objects import filesystem

BLOCK_IDS = 1 << 16
END_ID = 1

_MAGIC = b"IDBITS01"
#: Bits per id, ids, documents, blocks; then the magic.
_TRAILER = "<QQQQ8s"
_CACHED_WORDS = 1_000_000
_NEW_WORDS = 4_000
#: Longer runs of words take the tokenizers library more time a word.
_WORDS_AT_ONCE = 200
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_READ_IDS = 1 << 20
#: Stands for a missing document id in a file.
_NO_ID = -(1 << 63)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    planes = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(planes[:, 32 - bits:]).tobytes()


def unpack_ids(data: bytes, count: int, bits: int) -> np.ndarray:
    planes = np.zeros((count, 32), np.uint8)
    planes[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(planes, axis=1).view(">u4").ravel().astype("<u4")


class _Encoder(dict):
    """Texts to ids; as a dictionary, the ids of single words met so far.

    A tokenizer that drops white space never joins what it parts, so a text's
    ids are those of its words in a row. Words recur, and a look-up is far
    cheaper than encoding again. New words are encoded many at a time, which
    takes little more than half as long, and without their capitals and closing
    marks where those make no difference. A full dictionary starts anew.
    """

    def __init__(self, definition: str, bits: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = id_type(bits)
        special = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_special = re.compile(b"|".join(special)).search if special else lambda word: None
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = normal is not None and normal.normalize_str("A") == "a"
        self.parts_marks = parts is not None and len(parts.pre_tokenize_str("a.")) == 2

    def whole(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        for text in texts:
            yield self._pack(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def by_word(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        waiting: list[list] = []
        gaps: list[tuple[list, int, bytes]] = []
        for text in texts:
            waiting.append([])
            for piece in pieces(text):
                words = piece.split()
                found = list(map(self.get, words))
                waiting[-1].append(found)
                if None in found:
                    gaps += [(found, at, words[at]) for at, ids in enumerate(found) if ids is None]
            if len(gaps) >= _NEW_WORDS:
                yield from self._filled(waiting, gaps)
                waiting, gaps = [], []
        yield from self._filled(waiting, gaps)

    def _filled(self, texts: list[list], gaps: list[tuple[list, int, bytes]]) -> Iterator[bytes]:
        """Encode the words that were new and put their ids in the gaps they left."""
        parted = {word: self._plain_parts(word) for _, _, word in gaps}
        words = list({part for parts in parted.values() for part in parts if part not in self})
        for start in range(0, len(words), _WORDS_AT_ONCE):
            self._learn(words[start:start + _WORDS_AT_ONCE])
        for word, parts in parted.items():
            self[word] = b"".join(map(self.__getitem__, parts))
        for found, at, word in gaps:
            found[at] = self[word]
        for text in texts:
            yield b"".join(map(b"".join, text))
        if len(self) >= _CACHED_WORDS:
            self.clear()

    def _plain_parts(self, word: bytes) -> list[bytes]:
        """A word in lower case and its closing marks, if they are encoded apart."""
        bare = word.rstrip(_MARKS) if self.parts_marks else word
        marks = word[len(bare):]
        # Only a letter or number is sure to be parted from the marks after it.
        if marks and (self.has_special(word) or not bare or not bare.decode()[-1].lower()[-1].isalnum()):
            return [word]
        if self.ignores_case and bare.isascii() and not self.has_special(bare):
            bare = bare.lower()
        return [bare, marks] if marks else [bare]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words as one text and part its ids by where they start."""
        found = self.tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False)
        starts = np.cumsum([0] + [len(word.decode()) + 1 for word in words])
        width = np.dtype(self.kind).itemsize
        cuts = (width * np.searchsorted([start for start, _ in found.offsets], starts)).tolist()
        ids = self._pack(found.ids)
        self.update(zip(words, (ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)), strict=True))

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()


def id_type(bits: int) -> str:
    return "<u2" if bits <= 16 else "<u4"


@lru_cache(maxsize=2)
def _encoder(definition: str, bits: int) -> _Encoder:
    """One for each Python worker, which keeps it from task to task."""
    return _Encoder(definition, bits)


def encode(text: Column, definition: str, bits: int, end_id: int = END_ID, drops_space: bool = False) -> Column:
    """The ids of a text and `end_id`, as packed numbers of `id_type(bits)`."""
    end = np.array([end_id], id_type(bits)).tobytes()

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        own = _encoder(definition, bits)
        ids_of = own.by_word if drops_space else own.whole
        return pa.array([ids + end for ids in ids_of(utf8(texts))], pa.binary())

    return encoded(text)


def _range_of(docs: DataFrame, parts: int) -> Column:
    """The number of the id range that a row belongs to, ranges holding equally many rows.

    The limits come from the ids alone. Leaving them to Spark's range partitioning
    would encode every text twice, or store all ids once more.
    """
    shares = [i / parts for i in range(1, parts)]
    limits = np.array(docs.agg(F.percentile_approx("id", shares, 20 * parts)).first()[0] or [] if shares else [], np.int64)

    @F.arrow_udf("int")
    def found(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits, ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False)), pa.int32())

    return found(F.col("id"))


_FILES = "part int, file string, documents long, ids long"


def _write(folder: str, bits: int):
    """Write the documents of a task, in their order, as one file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated attempt writes a file of its own; only the file that the
        # finished attempt reports is ever read.
        name = f"ids-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin"
        store, root = filesystem(folder)
        docs, firsts, offsets, count, at = [], [], [], 0, 0
        waiting: list[np.ndarray] = []
        held = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:

            def blocks(last: bool) -> None:
                nonlocal waiting, held, at
                ids = np.concatenate(waiting) if waiting else np.empty(0, np.uint32)
                stop = len(ids) if last else len(ids) - len(ids) % BLOCK_IDS
                for start in range(0, stop, BLOCK_IDS):
                    data = pack_ids(ids[start:min(start + BLOCK_IDS, stop)], bits)
                    offsets.append(at)
                    at += len(data)
                    out.write(data)
                waiting, held = [ids[stop:]], len(ids) - stop

            for batch in batches:
                for doc, data in zip(batch.column("id").to_pylist(), batch.column("packed"), strict=True):
                    ids = np.frombuffer(data.as_buffer(), id_type(bits))
                    docs.append(_NO_ID if doc is None else doc)
                    firsts.append(count)
                    count += len(ids)
                    waiting.append(ids)
                    held += len(ids)
                    if held >= _READ_IDS:
                        blocks(last=False)
            blocks(last=True)
            for index in (offsets, docs, firsts):
                out.write(np.array(index, "<i8").tobytes())
            out.write(struct.pack(_TRAILER, bits, count, len(docs), len(offsets), _MAGIC))
        if docs:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [name], "documents": [len(docs)], "ids": [count],
            })

    return run


class TokenFile:
    """Random access to one file: documents by their place in it."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        end = size - struct.calcsize(_TRAILER)
        self.bits, self.count, documents, blocks, magic = struct.unpack(_TRAILER, source.read_at(size - end, end))
        if magic != _MAGIC:
            raise ValueError("not a token file")
        width = 8 * (blocks + 2 * documents)
        index = np.frombuffer(source.read_at(width, end - width), "<i8")
        self.offsets = np.append(index[:blocks], end - width)
        self.docs = index[blocks:blocks + documents]
        self.firsts = np.append(index[blocks + documents:], self.count)

    def ids(self, first: int, stop: int) -> np.ndarray:
        """All ids of the documents at places `first` to `stop` (excluded)."""
        start, end = int(self.firsts[first]), int(self.firsts[stop])
        if start == end:
            return np.empty(0, "<u4")
        block, last = start // BLOCK_IDS, (end - 1) // BLOCK_IDS
        at = int(self.offsets[block])
        data = self.source.read_at(int(self.offsets[last + 1]) - at, at)
        held = min((last + 1) * BLOCK_IDS, self.count) - block * BLOCK_IDS
        return unpack_ids(data, held, self.bits)[start - block * BLOCK_IDS:end - block * BLOCK_IDS]


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as source:
                    tokens = TokenFile(source)
                    first = 0
                    while first < len(tokens.docs):
                        # Documents of about `_READ_IDS` ids at a time, at least one.
                        stop = max(first + 1, int(np.searchsorted(tokens.firsts, tokens.firsts[first] + _READ_IDS, "right")) - 1)
                        ids = tokens.ids(first, stop)
                        cuts = tokens.firsts[first:stop + 1] - tokens.firsts[first]
                        docs = tokens.docs[first:stop]
                        yield pa.RecordBatch.from_pydict({
                            "id": pa.array(docs, mask=docs == _NO_ID),
                            "start": tokens.firsts[first:stop] + row["before"],
                            "n_tokens": np.diff(cuts),
                            "ids": pa.array([ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                        })
                        first = stop

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID, drops_space: bool = False) -> DataFrame:
    """Encode all texts and write them to `folder` in the order of their ids.

    `tokenizer_file` is a JSON definition for the tokenizers library, read once
    and sent to the tasks. Set `drops_space` for a tokenizer that drops white
    space, whose words can be encoded one by one. Every document ends with
    `end_id`. Returns the list of files in order: `part`, `file`, `documents`,
    `ids`; it is needed to read them.

    Ids are whole numbers. Null and empty texts give the end id alone. Rows
    without an id come first, repeated rows are written as often as given. An
    empty table gives no file. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    bits = max(1, (max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id)).bit_length())
    store, root = filesystem(folder)
    store.create_dir(root, recursive=True)
    parts = shuffle_partitions(docs)
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    packed = named.select("id", _range_of(named, parts).alias("part"), encode(F.col("text"), definition, bits, end_id, drops_space).alias("packed"))
    ordered = packed.repartitionById(parts, "part").sortWithinPartitions("id")
    return stage(ordered.mapInArrow(_write(folder, bits), _FILES), "token-files")


def read_token_files(files: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document in the files: `id_col`, `start` (ids of all documents
    before it), `n_tokens`, and `ids` as little-endian unsigned 32-bit numbers."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))
    spread = placed.repartitionById(shuffle_partitions(files), "part")
    return spread.mapInArrow(_read(folder), "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)
