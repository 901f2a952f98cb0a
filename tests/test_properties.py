"""Column functions against plain-Python statements of their rules, on random inputs."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from studylens.functions.conditions import condition_terms
from studylens.functions.countries import country_tokens
from studylens.functions.text import like_pattern_literal

ALPHABET = st.sampled_from(list("ab_%\\ ,;|\t") + ["É", "é", "x"])


def python_match(term: str, text: str) -> bool:
    """The search rule: stripped, lower-cased term; '_' one char, '%' any run; '\\x' is x."""
    t = term.strip().lower()
    if not t:
        return True
    out, i = [], 0
    while i < len(t):
        ch = t[i]
        if ch == "\\" and i + 1 < len(t):
            out.append(re.escape(t[i + 1]))
            i += 2
            continue
        out.append("." if ch == "_" else ".*" if ch == "%" else re.escape(ch))
        i += 1
    return re.search("".join(out), text.lower(), re.S) is not None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.text(ALPHABET, max_size=6), st.text(ALPHABET, max_size=12)),
                min_size=1, max_size=20))
def test_search_pattern_matches_rule(spark, pairs):
    pairs = [(t, x) for t, x in pairs if like_pattern_literal(t) is not None]
    if not pairs:
        return
    df = spark.createDataFrame([(i, x, like_pattern_literal(t)) for i, (t, x) in enumerate(pairs)],
                               "i int, x string, p string")
    got = {r[0]: r[1] for r in df.selectExpr("i", "lower(x) LIKE p").collect()}
    for i, (t, x) in enumerate(pairs):
        assert got[i] == python_match(t, x), (t, x)


def python_tokens(text):
    pieces = re.split(r"\s*[|,]\s*|;\s*", text or "")
    return [p.strip(" ") for p in pieces if p.strip(" ")]


def python_terms(text):
    if text is None:
        return None
    return [p.strip().lower() for p in text.split("; ") if p.strip()]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=15)), min_size=1, max_size=20))
def test_tokens_and_terms_match_rule(spark, texts):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string")
    got = {r.i: (r.c, r.t) for r in df.select("i", country_tokens("x").alias("c"),
                                               condition_terms("x").alias("t")).collect()}
    for i, x in enumerate(texts):
        assert got[i][0] == python_tokens(x), x
        assert got[i][1] == python_terms(x), x
