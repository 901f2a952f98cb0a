"""Country-token analytics: status matrix, monthly starts and collaboration groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir
from ..functions.countries import country_names, country_tokens, is_placeholder
from ..functions.dates import month_start, parse_full_date
from ..functions.labels import status_label
from ..functions.text import strip_unicode
from ..schemas import KEY
from .joins import join_small

def country_status_matrix(t: DataFrame) -> DataFrame:
    """Tokens (without 'none') per (country, status label); repeats within a study count."""
    rows = t.select(F.explode(country_tokens("location_country")).alias("country"),
                    status_label("overall_status").alias("overall_status"))
    return (rows.where(~is_placeholder("country")).groupBy("country", "overall_status")
            .agg(F.count(F.lit(1)).cast("int").alias("n")))


def country_month_starts(t: DataFrame) -> DataFrame:
    """Distinct dated studies per (start month, country token), 'none' dropped."""
    d = parse_full_date("start_date")
    rows = t.where(d.isNotNull()).select(
        month_start(d).alias("month"),
        F.explode(F.array_distinct(country_tokens("location_country"))).alias("country"))
    return (rows.where(~is_placeholder("country")).groupBy("month", "country")
            .agg(F.count(F.lit(1)).alias("trials_started")))


def country_links(t: DataFrame) -> DataFrame:
    """Edges (country, anchor): every token of a study linked to the study's smallest token.

    A star per study connects the same tokens as all pairs would, with one edge
    per token; distinct edges are few (bounded by the country vocabulary).
    """
    toks = F.array_distinct(F.filter(country_tokens("location_country"), lambda x: ~is_placeholder(x)))
    s = t.select(toks.alias("toks")).where(F.size("toks") > 0)
    return (s.select(F.explode("toks").alias("country"), F.array_min("toks").alias("anchor"))
            .distinct())


def country_collaboration_components(t: DataFrame) -> DataFrame:
    """(country, component): the smallest token reachable through shared studies.

    Minimum-label propagation over the edge list, with pointer jumping: each
    round every node takes the smallest label among itself and its neighbours,
    then the label of that label.  Labels only ever decrease within a finite
    set, so the loop ends exactly when nothing changes, after about log2 of the
    graph's diameter rounds.  Every round is checkpointed to the shared folder,
    so lineage stays short and a lost executor recomputes one round only.
    """
    ensure_checkpoint_dir(t.sparkSession)
    edges = country_links(t)
    both = (edges.select(F.col("country").alias("u"), F.col("anchor").alias("v"))
            .unionByName(edges.select(F.col("anchor").alias("u"), F.col("country").alias("v")))
            .distinct().checkpoint())
    labels = both.select(F.col("u").alias("country")).distinct().withColumn("component", F.col("country"))
    labels = labels.checkpoint()
    while True:
        cand = (both.join(labels.withColumnRenamed("country", "v"), "v")
                .groupBy(F.col("u").alias("country")).agg(F.min("component").alias("cand")))
        step = labels.join(cand, "country", "left").select(
            "country", F.least("component", F.coalesce("cand", "component")).alias("component"))
        jump = labels.select(F.col("country").alias("component"), F.col("component").alias("_jump"))
        new = (step.join(jump, "component", "left")
               .select("country", F.least("component", F.coalesce("_jump", "component")).alias("component"))
               .checkpoint())
        changed = (new.join(labels.withColumnRenamed("component", "old"), "country")
                   .where(F.col("component") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels


def country_name_variants(t: DataFrame) -> DataFrame:
    """Country tokens written more than one way (case or surrounding whitespace).

    One row per written form whose normalised form (Unicode whitespace stripped,
    lower-cased) has at least two written forms: normalised, country (as
    written) and n (tokens written that way).  A cleanup list for mapping tokens
    to canonical names; 'none' is left out.
    """
    tokens = t.select(F.explode(country_tokens("location_country")).alias("country")).where(
        ~is_placeholder("country"))
    counts = tokens.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    keyed = counts.withColumn("normalised", F.lower(strip_unicode("country")))
    forms = keyed.groupBy("normalised").agg(F.count(F.lit(1)).alias("_forms"))
    return (keyed.join(forms.where("_forms > 1"), "normalised", "left_semi")
            .select("normalised", "country", "n"))


MAPPING = "spelling string, canonical string, n bigint, reviewed string"


def country_mapping(t: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """One row for each spelling of a country: its canonical name, its count, and what a reviewer has set.

    Names that differ only in case are one country.  Its name is the one that a reviewer
    has set for any of its spellings in ``reviewed``, a mapping from an earlier run, or else
    the most frequent spelling; ties go to the first by code point.  'none' is no country.
    """
    counts = (t.select(F.explode(country_names("location_country")).alias("spelling")).groupBy("spelling")
              .agg(F.count(F.lit(1)).alias("n")).withColumn("_country", F.lower("spelling")).where("_country <> 'none'"))
    most = Window.partitionBy("_country").orderBy(F.desc("n"), "spelling")
    if reviewed is None:
        mapping = counts.withColumn("reviewed", F.lit(None).cast("string"))
    else:
        mapping = counts.join(reviewed.where("reviewed is not null").select("spelling", "reviewed"), "spelling", "left")
    whole = most.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    name = F.coalesce(F.first("reviewed", ignorenulls=True).over(whole), F.first("spelling").over(whole))
    return mapping.select("spelling", name.alias("canonical"), "n", "reviewed")


def canonical_countries(t: DataFrame, mapping: DataFrame) -> DataFrame:
    """(nct_id, country): the canonical name of every country a study names, once each."""
    named = t.select(KEY, F.explode(F.array_distinct(country_names("location_country"))).alias("spelling"))
    return join_small(named, mapping.select("spelling", F.col("canonical").alias("country")), "spelling").select(
        KEY, "country").distinct()
