"""Explorer panels over filtered studies, and the facet lists offered for selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, parse_full_date
from ..functions.labels import status_label, type_label
from ..functions.text import is_blank
from ..schemas import KEY
from .marts import month_status_counts, status_counts, token_counts

TOP_COUNTRIES = 20
FACET_COUNTRIES = 50
LISTING_ROWS = 500
LAST_MONTHS = 24

# Statuses that the month x status grid shows as columns, in column order.
PIVOT_STATUSES = ["active_not_recruiting", "completed", "not_yet_recruiting",
                  "recruiting", "terminated", "withdrawn"]

LISTING_COLUMNS = ["nct_id", "brief_title", "overall_status", "study_type", "start_date", "location_country"]


def monthly(filtered: DataFrame) -> DataFrame:
    """Studies started per month (months without starts are absent)."""
    d = parse_full_date("start_date")
    return (filtered.where(d.isNotNull()).groupBy(month_start(d).alias("month"))
            .agg(F.count(F.lit(1)).cast("int").alias("trials_started")))


def status(filtered: DataFrame) -> DataFrame:
    return status_counts(filtered)


def month_status(filtered: DataFrame) -> DataFrame:
    return month_status_counts(filtered)


def month_status_pivot(filtered: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Month by status grid, one integer column per status, 0 for gaps.

    Without ``statuses`` the columns are all labels of the filtered studies, by name.
    """
    if statuses is None:
        statuses = sorted(r[0] for r in status(filtered).select("overall_status").collect())
    counts = month_status_counts(filtered.where(status_label("overall_status").isin(statuses)))
    grid = counts.groupBy("month").pivot("overall_status", statuses).agg(F.first("trials_started"))
    return grid.select("month", *[F.coalesce(F.col("`" + s.replace("`", "``") + "`"), F.lit(0)).cast("int").alias(s) for s in statuses])


def month_status_grid(filtered: DataFrame) -> DataFrame:
    """The same grid as rows: every month with every label of the filtered studies, 0 for gaps.

    Unlike columns, rows can hold any label, also one called 'month'.
    """
    counts = month_status_counts(filtered)
    labels = F.array(*[F.lit(r[0]) for r in status(filtered).select("overall_status").collect()]).cast("array<string>")
    cells = counts.select("month").distinct().select("month", F.explode(labels).alias("overall_status"))
    return cells.join(counts, ["month", "overall_status"], "left").select(
        "month", "overall_status", F.coalesce("trials_started", F.lit(0)).cast("int").alias("trials_started"))


def top_by_count(counts: DataFrame, label: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``n``, ties by label ascending (code-point order)."""
    return counts.orderBy(F.col("n").desc(), F.col(label).asc()).limit(k)


def top_countries(filtered: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """Most frequent tokens of the filtered studies, 'None' kept."""
    return top_by_count(token_counts(filtered, drop_placeholder=False), "country", k)


def recency_key():
    return F.coalesce(F.col("start_date"), F.col("last_update_post_date"))


def recent_listing(filtered: DataFrame, k: int = LISTING_ROWS) -> DataFrame:
    """Newest studies by the text of start date (else last update), with display labels."""
    return (filtered.orderBy(recency_key().desc_nulls_last(), F.col(KEY).asc()).limit(k)
            .select(KEY, "brief_title", status_label("overall_status").alias("overall_status"),
                    type_label("study_type").alias("study_type"), "start_date", "location_country"))


def listing_ranks(filtered: DataFrame, k: int = LISTING_ROWS) -> DataFrame:
    """(nct_id, place) of the listing, the first row in place 1."""
    order = [recency_key().desc_nulls_last(), F.col(KEY).asc()]
    listed = filtered.orderBy(*order).limit(k)
    return listed.select(KEY, F.row_number().over(Window.orderBy(*order)).alias("place"))


def last_months(monthly_rows: DataFrame, k: int = LAST_MONTHS) -> DataFrame:
    """The latest ``k`` rows of the monthly panel, oldest first (rows, not calendar months)."""
    return monthly_rows.orderBy(F.col("month").desc()).limit(k).orderBy("month")


def facet_statuses(t: DataFrame) -> DataFrame:
    """Distinct lower-cased statuses of the whole table, NULL and blank left out."""
    c = F.col("overall_status")
    return t.where(c.isNotNull() & ~is_blank(c)).select(F.lower(c).alias("s")).distinct()


def facet_study_types(t: DataFrame) -> DataFrame:
    """Distinct study types with NULL shown as 'Unknown'; blank left out; case kept."""
    lab = type_label("study_type")
    return t.where(~is_blank(lab)).select(lab.alias("t")).distinct()


def facet_countries(t: DataFrame, k: int = FACET_COUNTRIES) -> DataFrame:
    """Names of the ``k`` most frequent country tokens, 'None' kept."""
    return top_by_count(token_counts(t, drop_placeholder=False), "country", k).select(F.col("country").alias("c"))
