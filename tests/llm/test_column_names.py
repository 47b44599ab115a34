"""Operators on documents whose extra columns carry the operators' own names."""

import pytest

from lmpflow.llm import collocations, decontaminate, mixing, quality, sharding, simhash_dedup, substring_dedup

NAMES = (
    "id key size number limit copies copy _copy _key _full _limit _id _read _place _range _row _of shard slot row before grade rated found part "
    "file packed ids n_words removed kept_text fingerprint component_id mark band a b node component block item count rank phrase expected_grade tail_probability"
).split()


@pytest.fixture(scope="module")
def crowded(spark):
    texts = ["some words of a text", None, "", "other words, of another text " * 8, "some words of a text"]
    rows = [(i, text, "web" if i else None, "en", *[7] * len(NAMES)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, " + ", ".join(f"`{n}` int" for n in NAMES))


def test_filters_keep_all_columns(spark, crowded):
    ratings = spark.createDataFrame([(0, 1), (3, 0), (3, None)], "doc_id long, grade int")
    benchmark = spark.createDataFrame([(1, "another text other words")], "item_id long, text string")
    model = quality.fit_on_ratings(crowded, ratings)
    assert quality.select_by_grade(crowded, model, keep_probability=0).count() == 5
    for kept, count in [(simhash_dedup.drop_near_copies(crowded), 3), (decontaminate.drop_contaminated(crowded, benchmark), 4), (mixing.take_mix(crowded), None)]:
        assert kept.columns == crowded.columns
        assert kept.collect() and (count is None or kept.count() == count)


def test_reports_read_only_their_own_columns(crowded):
    assert mixing.mix_sources(crowded).count() == 5
    assert simhash_dedup.simhash_groups(crowded).count() == 5
    assert substring_dedup.drop_repeated_passages(crowded).count() == 5
    assert sharding.balanced_shards(crowded).count() == 5
    assert collocations.phrases(crowded, least_count=8).count() > 0


def test_written_shards_hold_every_row(spark, crowded, scratch):
    sharding.write_shards(crowded, f"{scratch}/shards", shards=2)
    back = spark.read.parquet(f"{scratch}/shards")
    plan = {r.doc_id: r.shard for r in sharding.balanced_shards(crowded, shards=2).collect()}
    assert {r.doc_id: r.shard for r in back.collect()} == plan
    assert sorted(back.columns) == sorted(crowded.columns)
    assert {r.doc_id: r.text for r in back.collect()} == {r.doc_id: r.text for r in crowded.collect()}
