import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lmpflow.llm import byte_pairs, token_alignment
from lmpflow.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_file

#: Made-up pieces of text that are hard to cut: white space of all kinds, control
#: strings of tokenizers, contractions, repeated letters and rare scripts.
HARD = [*"aab  \n\t\r'sЖé漢①½\x00\x1c\x85\xa0　🙂▁,.", "<|endoftext|>", "</s>", "<0x0A>", "'ll", "aaaaaaa", " the", "   ", "ing"]


def hard_texts(count):
    random.seed(count)
    return ["".join(random.choices(HARD, k=random.randrange(1, 25))) for _ in range(count)]


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_those_of_the_library(special):
    with open(tokenizer_file(BYTE_TOKENIZER), encoding="utf-8") as source:
        own = byte_pairs.BytePairs(source.read(), special)
    library = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    library.encode_special_tokens = not special
    texts = [*hard_texts(4000), "", " ", "x" * 70_000, " " * 70_000, "Größe für alle " * 5000]
    for text, ids, expected in zip(texts, own.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, text[:80]
        assert own.decode(ids) == text
    cut = np.array(library.encode("漢🙂", add_special_tokens=False).ids[:-1], "<u4")
    assert own.decode(cut.tobytes()) == library.decode(cut.tolist(), skip_special_tokens=False)


def test_texts_go_there_and_back_in_spark(make_docs, odd_texts):
    with open(tokenizer_file(BYTE_TOKENIZER), encoding="utf-8") as source:
        definition = source.read()
    docs = make_docs([*odd_texts, (6, "repeated id"), (None, "no id")])
    coded = docs.select("text", byte_pairs.encode_texts(docs["text"], definition).alias("ids"))
    rows = coded.select("text", F.length("ids").alias("n"), byte_pairs.decode_texts(F.col("ids"), definition).alias("back")).collect()
    assert len(rows) == len(odd_texts) + 2
    assert all(r.back == (r.text or "") and r.n % 4 == 0 for r in rows)
    assert make_docs([]).select(byte_pairs.encode_texts(F.col("text"), definition)).count() == 0


def slow_alignment(texts):
    """Groups of each text by the ends that both sides share, then counts over all."""
    library = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    library.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_TOKENIZER))
    letters = byte_pairs.byte_letters()
    groups = []
    for text in texts:
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        left = [bytes(letters[c] for c in library.id_to_token(i)) for i in a]
        right = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p[:3] == "<0x" else p.replace("▁", " ").encode() for p in map(other.id_to_piece, b)]
        if not text or b"".join(left) != (" " + text).encode() or b"".join(right) != (" " + text).encode():
            groups.append([])
            continue
        ends = [np.cumsum([len(x) for x in side]) for side in (left, right)]
        shared = np.intersect1d(*ends)
        cuts = [np.searchsorted(side, shared, side="right") for side in ends]
        groups.append([(a[i:j], b[k:m]) for i, j, k, m in zip([0, *cuts[0]], cuts[0], [0, *cuts[1]], cuts[1], strict=False)])
    links = [[(i, j) for x, y in own for i in x for j in y] for own in groups]
    counts = Counter(pair for own in links for pair in set(own))
    most = {}
    for (a, _), count in counts.items():
        most[a] = max(count, most.get(a, 0))
    out = []
    for own, linked in zip(groups, links, strict=True):
        told = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        out.append((
            sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(linked), hashlib.sha256(told.encode()).hexdigest() if own else "",
            sum(counts[p] == most[p[0]] for p in linked), sum(counts[p] for p in linked),
        ))
    return out, counts


@pytest.mark.parametrize("block", [1 << 21, 50])
def test_alignment_equals_brute_force(make_docs, odd_texts, block, monkeypatch):
    texts = [text for _, text in odd_texts] + hard_texts(300) + ["again and again"] * 40 + ["", None, "x▁y", " "]
    # Tasks get the block size with the function that Spark sends them.
    monkeypatch.setattr(token_alignment, "_BLOCK_LINKS", block)
    measures, linked = token_alignment.align_tokenizers(make_docs(list(enumerate(texts))), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    expected, counts = slow_alignment([text or "" for text in texts])
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    found = {r.doc_id: tuple(r[n] for n in names) for r in measures.collect()}
    assert found == dict(enumerate(expected))
    assert {(r.a, r.b): r.documents for r in linked.collect()} == counts


def test_no_texts_to_align(make_docs):
    measures, linked = token_alignment.align_tokenizers(make_docs([]), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    assert measures.count() == 0 and linked.count() == 0
