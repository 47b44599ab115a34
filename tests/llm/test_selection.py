import os
import random

import pytest
from pyspark.sql import functions as F

from lmpflow.llm import decontaminate, mixing, quality, sharding
from lmpflow.llm.queries import grades, table


def test_shards_are_contiguous_even_and_gapless(make_docs):
    random.seed(1)
    rows = [(i, "x" * random.randrange(200)) for i in range(400)] + [(None, None), (3, "ä"), (3, "ä")]
    found = sharding.balanced_shards(make_docs(rows), shards=5).orderBy(F.asc_nulls_first("doc_id"), "shard", "slot").collect()
    assert len(found) == len(rows)
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    total = sum(r["size"] for r in found)
    for shard in range(5):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 5) <= 201
    assert total == sum(len((t or "").encode()) + 1 for _, t in rows)
    assert sharding.balanced_shards(make_docs([])).count() == 0


def test_mix_meets_targets_and_caps(make_docs):
    random.seed(2)
    rows = [(i, "w " * random.randrange(40), random.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    docs = make_docs(rows)
    found = mixing.mix_sources(docs).collect()
    source = {r[0]: r[2] for r in rows}
    sizes, targets, taken = {}, {}, {}
    for r in found:
        key = source[r.doc_id]
        sizes[key] = sizes.get(key, 0) + r["size"]
        taken[key] = taken.get(key, 0) + r["size"] * r.copies
        targets[key] = r.target
        assert r.copies <= 2
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for key, target in targets.items():
        assert target <= 2 * sizes[key] + 1e-6
        assert abs(taken[key] - target) <= 40
    again = mixing.take_mix(docs)
    assert again.columns == docs.columns
    assert again.count() == sum(r.copies for r in found)
    assert mixing.mix_sources(make_docs([])).count() == 0
    assert {r.copies for r in mixing.mix_sources(make_docs([(1, None), (2, " ")])).collect()} == {0}


def test_passages_are_found_where_they_are(spark, make_docs):
    item = "What is the tallest tree, and where does it grow? In the north."
    benchmark = spark.createDataFrame([(1, item), (2, "Short one!"), (3, None), (4, ""), (None, "no name at all"), (2, "Short one!")], "item_id long, text string")
    hit = "Say: (WHAT is the\ntallest tree and where does it grow) ok"
    docs = make_docs([(1, hit), (2, "a short, one"), (3, None), (4, ""), (5, "what is the tallest tree"), (6, "No name at ALL"), (7, item + " " + item)])
    for size in (1 << 20, 20):
        column = decontaminate.benchmark_passages(docs["text"], benchmark, automaton_bytes=size)
        found = {r.doc_id: r.f for r in docs.select("doc_id", column.alias("f")).collect()}
        assert {i: (f.n_hit, f["items"]) for i, f in found.items()} == {
            1: (10, ["1"]), 2: (2, ["2"]), 3: (0, []), 4: (0, []), 5: (0, []), 6: (4, []), 7: (26, ["1"]),
        }
        (place,) = found[1].passages
        assert hit[place.start:place.stop] == "WHAT is the\ntallest tree and where does it grow"
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5}


def test_held_out_documents_are_graded_right(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = table(spark, folder, "documents")
    rated = table(spark, folder, "labels").select("doc_id", grades().alias("grade"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = quality.fit_on_ratings(docs, rated.where(~held_out))
    assert list(model.thresholds) == sorted(model.thresholds)
    kept = quality.select_by_grade(docs, model).select("doc_id", F.lit(1).alias("kept"))
    share = {r.grade: r.kept for r in rated.where(held_out).join(kept, "doc_id", "left").groupBy("grade").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("kept")).collect()}
    assert share[2] > 0.95 and share[0] < 0.2 and share[1] < 0.2


def test_grading_without_ratings_or_text(spark, make_docs, odd_texts):
    docs = make_docs(odd_texts)
    model = quality.fit_on_ratings(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert quality.select_by_grade(docs, model).count() == len(odd_texts)
    assert quality.select_by_grade(make_docs([]), model).count() == 0
