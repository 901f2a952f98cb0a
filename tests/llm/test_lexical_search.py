"""Lexical search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from studylens.llm import lexical_search as search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(docs, queries, k):
    """The same result from plain loops over all documents and queries."""
    counts = [(key, Counter(terms(text))) for key, text in docs if key is not None]
    sizes = [c.total() for _, c in counts]
    n_docs, n_words = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in queries:
        scored = []
        for (key, count), size in zip(counts, sizes):
            score = 0
            for t in terms(text):
                if t in count:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += weight * (10 ** 9 * count[t] // (1000 * count[t] + 12 * (75 + 25 * size * n_docs // n_words)))
            if score > 0:
                scored.append((-score, key))
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)] + ["Ünd", "the", "A", "日本", "x_y", "don't"]
    weights = [1 / (i + 1) for i in range(3000)] + [0.5] * 6
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([0, 3, 30, 30, 200, 900])))) for i in range(1500)]
    docs += [(5000 + i, docs[7][1] + " w9") for i in range(60)] + [(9000, None), (None, "w1 w2 w2999"), docs[3], (9001, "\x00 ... !")]
    queries = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40])))) for i in range(40)]
    return docs, queries + [(100, docs[7][1]), (101, None), (102, "?"), (103, "unknownword"), (104, "w1 w1 w1 W1 w2")]


@pytest.mark.parametrize("k, shard", [(20, 1 << 15), (3, 200)])
def test_results_match_all_scores(spark, rows, monkeypatch, k, shard):
    docs, queries = rows
    monkeypatch.setattr(search, "SHARD_DOCS", shard)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("id", "item", "rank")})
    asked = spark.createDataFrame(queries + [(None, "w1"), queries[0]], "item_id long, text string")
    found = search.search_documents(table.repartition(3), asked, k=k).collect()
    assert sorted(map(tuple, found)) == every_score(docs, queries, k)


def test_queries_in_several_groups(spark, rows, monkeypatch):
    docs, queries = rows
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 20)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = search.search_documents(spark.createDataFrame(docs, "doc_id long, text string"), asked)
    assert sorted(map(tuple, found.collect())) == every_score(docs, queries, 20)


def test_hopeless_blocks_stay_packed(rows):
    docs, _ = rows
    words = {t: i for i, t in enumerate({t for _, text in docs for t in search.terms_of(text)})}
    shard = search._Shard()
    for key, text in docs[:1500]:
        found = search.terms_of(text)
        shard.add(key, len(found), [words[t] for t in found])
    row = next(shard.row().itertuples())
    weights = {t: math.floor(1000 * math.log((2 * shard.docs + 2) / (2 * n + 1))) for t, n in zip(row.terms.tolist(), row.holders)}
    lists = search._Lists(row, weights, shard.docs, shard.words)
    query = {words[t]: 1 for t in (b"w1500", b"w700", b"w0", b"w1", b"the")}
    search._best(lists, query, 3)
    assert 0 < len(lists.open) < sum(b - a for a, b in (lists.blocks[t] for t in query))


def test_empty_tables(spark, rows):
    docs, queries = (spark.createDataFrame(r, "doc_id long, text string") for r in rows)
    queries = queries.withColumnRenamed("doc_id", "item_id")
    assert search.search_documents(docs.limit(0), queries).collect() == []
    assert search.search_documents(docs, queries.limit(0)).collect() == []
