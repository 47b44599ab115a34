import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lmpflow.llm import chat_format, curve_neighbors, token_files, warc
from lmpflow.llm.queries import tokenizer_file


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001)
    data = token_files.pack_ids(ids, bits)
    assert len(data) == math.ceil(1001 * bits / 8)
    assert (token_files.unpack_ids(data, 1001, bits) == ids).all()


@pytest.mark.parametrize("name, drops_space", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_files_give_back_all_ids_in_order(make_docs, odd_texts, scratch, name, drops_space):
    path = os.path.join(os.path.dirname(tokenizer_file()), name)
    texts = [*odd_texts, (0, "It's 3.5, isn't it?<|endoftext|>É é x"), (6, "repeated id")]
    files = token_files.write_token_files(make_docs(texts), scratch, path, drops_space=drops_space)
    found = token_files.read_token_files(files, scratch).orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(path), 0
    expected = {}
    for doc, text in texts:
        expected.setdefault(doc, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    assert [r.doc_id for r in found] == sorted(doc for doc, _ in texts)
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        expected[row.doc_id].remove(ids)
        assert (row.start, row.n_tokens) == (at, len(ids))
        at += len(ids)


def test_no_documents_give_no_token_file(make_docs, scratch):
    files = token_files.write_token_files(make_docs([]), scratch, tokenizer_file())
    assert files.count() == 0 and token_files.read_token_files(files, scratch).count() == 0


def test_archives_round_trip_and_selection(spark, scratch):
    long = "<p>ä" + "x" * 200
    pages = [(5, "http://a.b/ü?q=1\r\nX: y", long), (2, None, long), (9, "u", long), (3, "u", "tiny"), (4, "u", "tiny"), (6, "u", None), (7, "u", "\r\n\r\n"), (None, "u", long)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    records = warc.read_archives(index, scratch)
    found = {r.page_id: r for r in warc.with_payload_sizes(records).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        data = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert found[page].refers_to == (2 if page in (5, 9) else None)
        assert found[page].record_type == ("revisit" if page in (5, 9) else "response")
    (one,) = warc.read_archives(index.where("id = 2"), scratch).collect()
    assert bytes(one.payload).decode() == long
    assert warc.read_archives(index.where("false"), scratch).count() == 0


def test_chats_read_back_exactly(spark):
    # Made-up turns with control strings of several chat formats.
    texts = ["</s>[INST] ok [/INST]", "<|end|>", r"<\|end|> <\\|next|>", "<", "|x", "", None, "[[INST]", "a\\", "$1 \\2", "ü\n"]
    random.seed(3)
    turns = [(c, t, random.choice(["user", "assistant", None, "<|text|>"]), random.choice(texts)) for c in range(40) for t in range(random.randrange(1, 9))]
    random.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(table)
    rows = chats.select("conv_id", "text", chat_format.read_turns(F.col("text")).alias("turns"), chat_format.loss_text(F.col("segments")).alias("loss")).collect()
    assert len(rows) == 40
    for row in rows:
        own = sorted((t for t in turns if t[0] == row.conv_id), key=lambda t: t[1])
        assert [(t.role, t.text) for t in row.turns] == [(role or "", text or "") for _, _, role, text in own]
        assert row.loss == "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert "</s>" not in row.text and row.text.count("<|role|>") == 1 + sum((a[2] or "") != (b[2] or "") for a, b in zip(own, own[1:], strict=False))
    assert chat_format.format_chats(table.where("false")).count() == 0


def test_hilbert_neighbours_touch():
    side = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = curve_neighbors.hilbert_keys(side, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(side[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("block", [1 << 14, 64])
def test_neighbours_against_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(curve_neighbors, "_BLOCK", block)
    monkeypatch.setattr(curve_neighbors, "_LEAST_BLOCK", block)
    random.seed(6)
    vectors = {i: [random.gauss(0, 1) * (1 + i % 3) for _ in range(12)] for i in range(700)}
    vectors |= {700 + i: vectors[5] for i in range(30)}
    # One vector of another length, longer than all others, and a group of shorter ones.
    vectors |= {800: [1.0] * 13} | {810 + i: [random.gauss(0, 1) for _ in range(5)] for i in range(30)}
    odd = [(9001, None), (9002, []), (9003, [0.0] * 12), (9004, [float("nan")] * 12), (9005, [None] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in curve_neighbors.nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=8).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = wanted = 0
    assert set(found) == {i for i in vectors if i % 10 == 0} - {800}
    for query, near in found.items():
        scores = {i: float((np.array(v) * vectors[query]).sum()) for i, v in vectors.items() if i != query and len(v) == len(vectors[query])}
        assert near == sorted(((i, scores[i]) for i, _ in near), key=lambda x: (-x[1], x[0]))
        assert len(near) == 8
        wanted += 8
        hits += sum(score >= sorted(scores.values())[-8] for _, score in near)
    assert hits / wanted >= 0.9


def test_clustered_vectors_need_a_short_reach(spark, monkeypatch):
    monkeypatch.setattr(curve_neighbors, "_LEAST_BLOCK", 32)
    reaches = []
    measured = curve_neighbors.measured_reach
    monkeypatch.setattr(curve_neighbors, "measured_reach", lambda *a: reaches.append(measured(*a)) or reaches[-1])
    random.seed(7)
    centres = [[random.gauss(0, 1) for _ in range(8)] for _ in range(40)]
    rows = [(i, [x / math.dist(c, [0] * 8) + random.gauss(0, 0.01) for x in c]) for i in range(2000) for c in [centres[i % 40]]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    near = curve_neighbors.nearest_neighbours(table, F.col("vec_id") < 40, k=10).collect()
    assert sum(r.vec_id % 40 == r.query_id % 40 for r in near) >= 0.9 * 400
    # A random order would have to search nearly everything.
    (curves, reach), = reaches
    assert curves * 2 * reach < 1000


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    rows = curve_neighbors.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in rows] == [(2, 2.0), (1, 0.5)]
    assert curve_neighbors.nearest_neighbours(table, F.lit(False)).count() == 0
    assert curve_neighbors.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0
