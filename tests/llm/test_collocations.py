import random
import re
from collections import Counter

from lmpflow.llm.collocations import collocations, phrases


def slow_phrases(rows, least, longest=5):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i:i + size])] += 1
    out = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        inside = any(
            other == lang and len(long) > len(words) and b >= a and any(long[i:i + len(words)] == words for i in range(len(long)))
            for (other, long), b in counts.items()
        )
        out[lang, " ".join(words)] = (a, left, right, totals[lang], score, inside)
    return out


def test_phrases_equal_brute_force(spark):
    random.seed(5)
    words = ["New", "york", "city", "hall", "the", "a", "of", "É", "x\x1cy", "aa aa aa", "the\tbig", "end.", "so,", "odd!\r\n", ""]
    rows = [(random.choice(["en", "en", "de", None]), " ".join(random.choices(words, range(len(words), 0, -1), k=random.randrange(40)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("und", " \t\n"), ("fr", "only once here"), *[("en", "to be or not to be")] * 12]
    docs = spark.createDataFrame([(lang, text, 1, "own", 2) for lang, text in rows], "lang string, text string, a int, word string, n int")
    for least in (5, 12):
        found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score, r.inside) for r in phrases(docs, least_count=least).collect()}
        assert found == slow_phrases(rows, least)


def test_best_phrases_are_ranked_with_ties(spark):
    text = "a b. a b. c d. c d. e f. e f. e f. g h i. g h i."
    docs = spark.createDataFrame([(None, text)], "lang string, text string")
    rows = collocations(docs, most=3, least_count=2).orderBy("rank").collect()
    assert [(r.rank, r.phrase) for r in rows] == [(1, "a b"), (2, "c d"), (3, "g h i")]
    assert {r.lang for r in rows} == {"und"}
    assert collocations(docs.where("false")).count() == 0


def test_counts_beyond_64_bits_stay_exact(spark):
    from pyspark.sql import functions as F

    from lmpflow.llm.collocations import _score

    a, n, left, right = 10**12 + 7, 10**14 + 3, 10**13 + 1, 10**12 + 9
    row = spark.range(1).select(_score(F.lit(a), F.lit(n), F.array(F.lit(left)), F.array(F.lit(right))).alias("cut")).first()
    assert row.cut.score == 1000 * a * n // (left * right)
