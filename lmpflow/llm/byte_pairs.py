"""Byte-pair encoding and decoding along a trie of words.

What byte-pair encoding makes of a text ends in the same way whatever follows
only if no merge would join the parts; so each prefix of a word has one last
token, and the encoding of the prefix before that token is found the same way.
Distinct words are put in a trie and their last tokens found depth first: words
that begin alike share all that work. Ids of words met before are kept.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from lmpflow.llm.words import in_runs

#: How byte-level tokenizers part a text into words before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces kept before the older ones go, unless they are met again.
_CACHED_PIECES = 400_000
_CACHED_PAIRS = 1_000_000
#: No piece longer than this is kept; such pieces seldom recur.
_KEPT_LENGTH = 64
_NEVER = 1 << 62
_WORD_END = -1


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others are numbered from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges, and which tokens can stand side by side."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        model, letters = told["model"], byte_letters()
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        size = 1 + max(chain(ids.values(), self.special.values()))
        self.bytes_of = [b""] * size
        for token, i in ids.items():
            self.bytes_of[i] = bytes(map(letters.__getitem__, token)) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        #: Each token's merge: its place among all merges and the two tokens it joins.
        self.made = [-1] * size
        self.parts = [(i, i) for i in range(size)]
        self.merges: dict[tuple[int, int], int] = {}
        for place, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            pair_ids, joined = (ids[left], ids[right]), ids[left + right]
            self.merges[pair_ids] = place
            if self.made[joined] < 0:
                self.made[joined], self.parts[joined] = place, pair_ids
        #: Tokens by their bytes from the last to the first; a token's id lies under `_WORD_END`.
        self.backwards: dict = {}
        for i in range(size):
            if i not in self.special.values() and self.encodes_itself(i):
                node = self.backwards
                for byte in reversed(self.bytes_of[i]):
                    node = node.setdefault(byte, {})
                node[_WORD_END] = i

    def encodes_itself(self, token: int) -> bool:
        """Whether merging the bytes of a token gives that token, not others."""
        if self.made[token] < 0:
            return len(self.bytes_of[token]) == 1
        left, right = self.parts[token]
        return self.encodes_itself(left) and self.encodes_itself(right) and self._stay_apart(left, right, self.made[token])

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' bytes is these two tokens."""
        return self._stay_apart(left, right, _NEVER)

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge before `until` joins bytes across the border of two tokens.

        Going back in time, the token made last is taken apart. A merge across
        the border comes first if its place is earlier than that of both merges
        that used up the tokens there. Equal merges run from left to right.
        """
        left_used = right_used = until
        while True:
            place = self.merges.get((left, right), _NEVER)
            if place < left_used and (place < right_used or place == right_used < until):
                return False
            if self.made[left] < 0 and self.made[right] < 0:
                return True
            if self.made[left] > self.made[right]:
                left_used, left = self.made[left], self.parts[left][1]
            else:
                right_used, right = self.made[right], self.parts[right][0]


def _at_spaces(text: str) -> list[str]:
    return text.split(" ")


def _whole(piece: str | tuple) -> str:
    """What a piece stands for: after a space, or at the start of a text."""
    return piece[0] if isinstance(piece, tuple) else " " + piece


class BytePairs:
    """Texts to ids and back, as the tokenizers library does it.

    A text is cut at single spaces. A piece stands for itself with the space
    before it; the first piece of a text has none and is kept as a tuple.
    """

    def __init__(self, definition: str, special_tokens: bool = True, kept: int = _CACHED_PIECES):
        self.vocabulary = Vocabulary(definition)
        self.special = self.vocabulary.special if special_tokens else {}
        self.parting = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.token_ids = [np.uint32(i).tobytes() for i in range(len(self.vocabulary.bytes_of))]
        self.words = regex.compile(WORDS)
        self.borders = regex.compile(r"(?<=[^\s\x1C-\x1F]) ")
        self.pieces: dict[str | tuple, bytes] = {}
        self.older: dict[str | tuple, bytes] = {}
        self.kept = kept
        self.pairs: dict[int, bool] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        for run in in_runs(texts):
            yield from self._encode_run(run)

    def _encode_run(self, texts: list[str]) -> Iterator[bytes]:
        parted = [self._pieces(text, _at_spaces) for text in texts]
        if len(self.pieces) > self.kept:
            self.older, self.pieces = self.pieces, {}
        fresh = self._unmet(parted)
        # A word can reach across a space that comes after white space.
        odd = {piece for piece in fresh if _whole(piece)[-1:].isspace()}
        if odd:
            parted = [pieces if odd.isdisjoint(pieces) else self._pieces(text, self.borders.split) for text, pieces in zip(texts, parted, strict=True)]
            fresh = self._unmet(parted)
        rare = self._learn(fresh)
        for pieces in parted:
            try:
                yield b"".join(map(self.pieces.__getitem__, pieces))
            except KeyError:
                yield b"".join(rare[piece] if piece in rare else self.pieces[piece] for piece in pieces)

    def _unmet(self, parted: list[list[str | tuple]]) -> set[str | tuple]:
        fresh = set(chain.from_iterable(parted)).difference(self.pieces)
        again = {piece: self.older[piece] for piece in fresh if piece in self.older}
        self.pieces.update(again)
        return fresh.difference(again)

    def _pieces(self, text: str, cut: Callable[[str], list[str]]) -> list[str | tuple]:
        parts = self.parting.split(text) if self.parting and self.parting.search(text) else [text]
        found: list[str | tuple] = []
        for part in parts:
            first, *others = [part] if part in self.special else cut(part)
            found += [(first,), *others]
        return found

    def _learn(self, pieces: set[str | tuple]) -> dict[str | tuple, bytes]:
        """Keep the ids of new pieces; those of long ones, or with white space last, are returned."""
        whole = {piece: _whole(piece) for piece in pieces}
        parted = {piece: self.words.findall(text) for piece, text in whole.items() if text not in self.special}
        words = set(chain.from_iterable(parted.values()))
        # A word after a space may have been met as a piece.
        ids = {word: self.pieces[word[1:]] for word in words if word[0] == " " and word[1:] in self.pieces}
        ids |= {word.decode(): found for word, found in self.encode_words({word.encode() for word in words.difference(ids)}).items()}
        found = {piece: b"".join(map(ids.__getitem__, words)) for piece, words in parted.items()}
        found |= {piece: self.token_ids[self.special[text]] for piece, text in whole.items() if text in self.special}
        rare = {piece for piece, text in whole.items() if len(text) > _KEPT_LENGTH or text[-1:].isspace()}
        self.pieces.update((piece, data) for piece, data in found.items() if piece not in rare)
        return {piece: found[piece] for piece in rare}

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The ids of distinct words, found depth first along their trie.

        Sorted words are the trie's leaves in depth-first order, so only the
        branch from the root to the present word is held: the last token and the
        ids of each prefix. The next word starts where it leaves that branch.
        """
        if len(self.pairs) > _CACHED_PAIRS:
            self.pairs.clear()
        pairs, backwards, token_ids = self.pairs, self.vocabulary.backwards, self.token_ids
        deepest = max(map(len, words), default=0)
        last, ids = [0] * deepest, [b""] * (deepest + 1)
        found, branch = {}, b""
        for word in sorted(words):
            depth = 0
            for ours, theirs in zip(word, branch):
                if ours != theirs:
                    break
                depth += 1
            for end in range(depth, len(word)):
                # Of the tokens that end here just one fits the last token before it.
                start, ending = end, backwards[word[end]]
                while True:
                    token = ending.get(_WORD_END)
                    if token is not None:
                        if not start:
                            break
                        pair = last[start - 1] << 32 | token
                        fits = pairs.get(pair)
                        if fits is None:
                            fits = pairs[pair] = self.vocabulary.side_by_side(last[start - 1], token)
                        if fits:
                            break
                    start -= 1
                    ending = ending[word[start]]
                last[end] = token
                ids[end + 1] = ids[start] + token_ids[token]
            found[word] = ids[len(word)]
            branch = word
        return found

    def decode(self, ids: bytes) -> str:
        """The text of some ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def byte_pairs(definition: str, special_tokens: bool = True) -> BytePairs:
    """One for each Python worker, which keeps it from task to task."""
    return BytePairs(definition, special_tokens)


def encode_texts(text: Column, definition: str, special_tokens: bool = True) -> Column:
    """The ids of a text as little-endian unsigned 32-bit numbers.

    `definition` is the JSON text of a byte-level tokenizer. With `special_tokens`
    their strings inside a text become those tokens, else they are plain text.
    Null and empty texts have no ids.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array(byte_pairs(definition, special_tokens).encode(text or "" for text in texts.to_pylist()), pa.binary())

    return encoded(text)


def decode_texts(ids: Column, definition: str) -> Column:
    """The text of ids that `encode_texts` gave; null ids give an empty text."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array(map(byte_pairs(definition).decode, (ids or b"" for ids in rows.to_pylist())), pa.string())

    return decoded(ids)
