import random

import xxhash

from lmpflow.llm import simhash_dedup, substring_dedup
from lmpflow.llm.components import connected_components


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(marks, near):
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if near(marks[a], marks[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_equal_all_pairs_search(make_docs, odd_texts):
    found = {r.doc_id: r for r in simhash_dedup.simhash_groups(make_docs(odd_texts)).collect()}
    marks = {i: slow_fingerprint(t) for i, t in odd_texts}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == marks
    assert {i: r.component_id for i, r in found.items()} == groups_by_all_pairs(marks, lambda a, b: (a ^ b).bit_count() <= 3)


def test_near_pairs_at_every_distance(spark):
    random.seed(4)
    marks = {random.getrandbits(64) for _ in range(30)}
    for mark in list(marks):
        for bits in range(1, 6):
            marks.add(mark ^ sum(1 << b for b in random.sample(range(64), bits)))
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    for most in (0, 1, 3, 5):
        rows = simhash_dedup.near_pairs(spark.createDataFrame([(m,) for m in signed], "mark long"), most).distinct().collect()
        assert {(r.a, r.b) for r in rows} == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= most}


def test_the_index_is_never_broadcast(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "marks"))
    plan = simhash_dedup.near_pairs(spark.read.parquet(str(tmp_path / "marks")))._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_one_of_each_group_stays_with_all_columns(make_docs, odd_texts):
    docs = make_docs([*odd_texts, (None, "no id here")])
    kept = simhash_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.collect()}
    assert {1, 6, None} <= left and not left & {2, 3, 7, 8}
    assert simhash_dedup.drop_near_copies(make_docs([])).count() == 0


def test_components_of_chain_star_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 300), (101, 100)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def slow_removal(texts, window):
    seen, kept = set(), {}
    for doc, text in sorted(texts):
        words = (text or "").encode().split()
        covered = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                covered.update(range(i, i + window))
            seen.add(key)
        kept[doc] = b" ".join(w for i, w in enumerate(words) if i not in covered).decode()
    return kept


def test_removal_equals_brute_force(make_docs, odd_texts):
    for window in (20, 3):
        rows = substring_dedup.drop_repeated_passages(make_docs(odd_texts), window=window).collect()
        assert {r.doc_id: r.kept_text for r in rows} == slow_removal(odd_texts, window)
        for row in rows:
            spans = [(s.start, s.stop) for s in row.removed]
            assert row.n_words - sum(b - a for a, b in spans) == len(row.kept_text.encode().split())
            assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:], strict=False))


def test_repeated_rows_and_missing_ids_keep_their_text(make_docs):
    text = " ".join(f"w{i}" for i in range(30))
    rows = substring_dedup.drop_repeated_passages(make_docs([(1, text), (1, text), (None, text)])).collect()
    assert [r.kept_text for r in rows] == [text] * 3
    assert substring_dedup.drop_repeated_passages(make_docs([])).count() == 0
