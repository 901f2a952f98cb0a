"""Condition-term analytics: term counts, co-occurrence and keyword trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.conditions import condition_terms
from ..functions.dates import month_start
from ..schemas import KEY

TREND_KEYWORDS = ["cancer", "leukemia", "lymphoma", "melanoma", "sarcoma"]


def study_terms(t: DataFrame) -> DataFrame:
    """(nct_id, terms): each study's distinct normalised condition terms."""
    return t.select(KEY, F.array_distinct(condition_terms("condition")).alias("terms"))


def condition_term_counts(t: DataFrame) -> DataFrame:
    """Studies naming each term (a term named twice by one study counts once)."""
    terms = study_terms(t).select(F.explode("terms").alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_studies"))


def term_pairs(terms_col: str = "terms"):
    """Unordered pairs (smaller term first) of one study's distinct terms.

    Pairs are built inside the row, from a sorted array.  A study's terms come
    from at most 1000 characters of text, so the pairs of one study are bounded
    no matter how large the table grows.
    """
    s = F.sort_array(F.col(terms_col))
    idx = F.sequence(F.lit(0), F.size(s) - 1)
    nested = F.transform(idx, lambda i: F.transform(
        F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
        lambda b: F.struct(F.element_at(s, i + 1).alias("term_a"), b.alias("term_b"))))
    return F.when(F.size(s) >= 2, F.flatten(nested))


def condition_cooccurrence(t: DataFrame) -> DataFrame:
    """(term_a, term_b, n_studies) for term pairs named together by at least one study."""
    pairs = study_terms(t).select(F.explode(term_pairs("terms")).alias("p")).select("p.*")
    return pairs.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("n_studies"))


def keyword_monthly_trends(staged: DataFrame, keywords: list[str] = TREND_KEYWORDS) -> DataFrame:
    """Dated staged studies per (keyword, start month) in one pass over the table.

    Each study emits one row per keyword its condition contains, so all keywords
    share a single scan and a single aggregation.
    """
    kws = F.array(*[F.lit(k.lower()) for k in keywords])
    hits = F.filter(kws, lambda k: F.col("condition").contains(k))
    rows = staged.where(F.col("start_date").isNotNull()).select(
        F.explode(hits).alias("keyword"), month_start("start_date").alias("month"))
    return rows.groupBy("keyword", "month").agg(F.count(F.lit(1)).alias("trials_started"))
