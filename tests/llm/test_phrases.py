"""Phrases against counting every run of words of every text."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from studylens.llm import phrases


def every_run(rows, least, longest, top):
    """The same result from plain loops over all runs of words."""
    found = []
    for lang in {lang or "und" for lang, _ in rows}:
        f = Counter()
        for of, text in rows:
            if (of or "und") == lang:
                low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
                    words = re.findall("[^ \t]+", piece)
                    f.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        often = {phrase: n for phrase, n in f.items() if n >= least and len(phrase) > 1}
        inside = Counter()
        for phrase, n in often.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    inside[phrase[i:i + size]] = max(inside[phrase[i:i + size]], n)
        rows_of = []
        for phrase, a in often.items():
            score, k = min((1000 * a * total // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            if inside[phrase] < a:
                rows_of.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        found += [(lang, rank, text.decode(), -a, l, r, total, -score)
                  for rank, (score, a, text, l, r) in enumerate(sorted(rows_of)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "The", "a", "of", "ünd", "x y", "日本", "\x00", "\x1c", "end.", "so,", "-", "b\tc", "one\nmore"] + [f"w{i}" for i in range(200)]
    weights = [60] * 14 + [1] * 200
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(words, weights, k=rng.randrange(60)))) for _ in range(400)]
    return rows + [("en", "the same five words again and again")] * 30 + [("en", None), (None, ""), ("fr", "a " * 50_000), ("es", None)]


@pytest.mark.parametrize("budget", [250_000, 40, 3])
def test_phrases_match_all_runs(spark, rows, budget):
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({c: F.lit("clash") for c in ("n", "suffix", "phrase")})
    found = phrases.find_phrases(docs.repartition(5), least=12, top=300, budget=budget)
    assert sorted(map(tuple, found.collect())) == every_run(rows, 12, 5, 300)


def test_scores_beyond_64_bits(spark):
    big = 3 * 10 ** 12
    counts = spark.createDataFrame([("en", "a b", 2, big), ("en", "a", 1, big + 1), ("en", "b", 1, big + 7)],
                                   "lang string, phrase string, words int, n long")
    totals = spark.createDataFrame([("en", 10 ** 14)], "lang string, total long")
    row = phrases._weakest_cut(counts.where("words > 1"), counts, totals).first()
    assert row["score"] == 1000 * big * 10 ** 14 // ((big + 1) * (big + 7))


def test_empty_table(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
