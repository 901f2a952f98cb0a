"""Refresh the panels of every saved explorer view in one batch.

Evaluating each saved view against every study would cost views x studies.
Instead each view's month window is expanded into its months (a few dozen rows
per view) and joined to the dated studies on the start month: a study meets only
the views whose window covers its month, which is an equi-join with a broadcast
side whose size is checked.  The remaining conditions (status, type, country,
search) are then tested on the matched pairs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.countries import country_tokens
from ..functions.dates import month_start, parse_full_date
from ..functions.labels import status_label, type_label
from ..functions.text import like_pattern, strip_unicode
from ..schemas import KEY
from .joins import join_small
from .panels import LISTING_COLUMNS, LISTING_ROWS, TOP_COUNTRIES, recency_key


def _clean(arr: str):
    """Selection list without blank items."""
    return F.filter(F.col(arr), lambda x: x.isNotNull() & (strip_unicode(x) != F.lit("")))


def view_months(views: DataFrame) -> DataFrame:
    """One row per (view, month) of its window, with the cleaned selections.

    Both bounds move to the first of their month; a reversed window has no months.
    """
    lo = F.trunc("start_month", "month")
    hi = F.trunc("end_month", "month")
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    return views.select(
        "filter_id",
        lo.alias("_lo"), hi.alias("_hi"),
        (F.size("statuses") == 0).alias("_any_status"), _clean("statuses").alias("_statuses"),
        (F.size("study_types") == 0).alias("_any_type"), _clean("study_types").alias("_types"),
        (F.size("countries") == 0).alias("_any_country"), _clean("countries").alias("_countries"),
        like_pattern("search").alias("_pattern"),
        F.explode(months).alias("month"))


def matched_studies(t: DataFrame, views: DataFrame) -> DataFrame:
    """(filter_id, study row) for every study passing every condition of a view."""
    d = parse_full_date("start_date")
    dated = t.withColumn("_d", d).where(F.col("_d").isNotNull()).withColumn("month", month_start("_d"))
    pairs = join_small(dated, view_months(views), "month", "inner")
    label = status_label("overall_status")
    typ = type_label("study_type")
    title = F.lower(F.coalesce(F.col("brief_title"), F.lit("")))
    cond = F.lower(F.coalesce(F.col("condition"), F.lit("")))
    passes = (
        F.col("_d").between(F.col("_lo"), F.col("_hi"))
        & (F.col("_any_status") | F.array_contains("_statuses", label))
        & (F.col("_any_type") | F.array_contains("_types", typ))
        & (F.col("_any_country")
           | F.exists(country_tokens("location_country"), lambda x: F.array_contains(F.col("_countries"), x)))
        & (F.col("_pattern").isNull() | F.like(title, F.col("_pattern")) | F.like(cond, F.col("_pattern"))))
    return pairs.where(passes).drop("_lo", "_hi", "_any_status", "_statuses", "_any_type", "_types",
                                    "_any_country", "_countries", "_pattern")


def saved_view_monthly(t: DataFrame, views: DataFrame) -> DataFrame:
    return (matched_studies(t, views).groupBy("filter_id", "month")
            .agg(F.count(F.lit(1)).cast("int").alias("trials_started")))


def saved_view_status(t: DataFrame, views: DataFrame) -> DataFrame:
    return (matched_studies(t, views)
            .groupBy("filter_id", status_label("overall_status").alias("overall_status"))
            .agg(F.count(F.lit(1)).cast("int").alias("n")))


def saved_view_top_countries(t: DataFrame, views: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """Top ``k`` tokens per view; the per-view window holds one row per distinct token."""
    m = matched_studies(t, views)
    tokens = m.select("filter_id", F.explode(country_tokens("location_country")).alias("country"))
    counts = tokens.groupBy("filter_id", "country").agg(F.count(F.lit(1)).cast("int").alias("n"))
    w = Window.partitionBy("filter_id").orderBy(F.col("n").desc(), F.col("country").asc())
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def _listed(t: DataFrame, views: DataFrame, k: int) -> DataFrame:
    """The first ``k`` studies of each view by recency, with position; the group limit runs before the shuffle."""
    w = Window.partitionBy("filter_id").orderBy(recency_key().desc_nulls_last(), F.col(KEY).asc())
    return matched_studies(t, views).withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)


def saved_view_listing(t: DataFrame, views: DataFrame, k: int = LISTING_ROWS) -> DataFrame:
    return _listed(t, views, k).select("filter_id", KEY, F.col("position").cast("int").alias("position"))


def listing_rows(t: DataFrame, views: DataFrame, k: int = LISTING_ROWS) -> DataFrame:
    """filter_id, position and the columns of the listing, with display labels."""
    labels = {"overall_status": status_label("overall_status"), "study_type": type_label("study_type")}
    return _listed(t, views, k).withColumns(labels).select("filter_id", "position", *LISTING_COLUMNS)


def view_changes(before: DataFrame, after: DataFrame, views: DataFrame) -> DataFrame:
    """filter_id, owner, nct_id and change ('entered' or 'left') of studies that pass a view in one of two tables only.

    Only studies that differ between the tables can do so, so it is enough to give those.
    """
    old = matched_studies(before, views).select("filter_id", KEY)
    new = matched_studies(after, views).select("filter_id", KEY)
    both = old.withColumn("_side", F.lit(-1)).unionByName(new.withColumn("_side", F.lit(1)))
    moved = both.groupBy("filter_id", KEY).agg(F.sum("_side").alias("_side")).where("_side <> 0")
    return join_small(moved, views.select("filter_id", "owner"), "filter_id").select(
        "filter_id", "owner", KEY, F.when(F.col("_side") > 0, "entered").otherwise("left").alias("change"))
