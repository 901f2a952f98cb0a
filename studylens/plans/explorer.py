"""The explorer's view: every panel for one selection, from one filtered pass.

The filter runs once and its result is written; the panels then read that.
Facets read the whole table and ignore the selection.  The default selection is
every status and study type offered by the facets, which are joined as small
lists (their size is checked before they are broadcast).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import status_label, type_label
from ..operators import panels
from ..operators.filters import FilterSpec
from ..operators.joins import join_small, written_once
from ..operators.quality import union_all


@dataclass
class ExplorerView:
    filtered: DataFrame
    panels: dict[str, DataFrame] = field(default_factory=dict)


def panel_set(filtered: DataFrame) -> dict[str, DataFrame]:
    monthly = panels.monthly(filtered)
    return {
        "monthly": monthly,
        "last_months": panels.last_months(monthly),
        "status": panels.status(filtered),
        "month_status": panels.month_status(filtered),
        "pivot": panels.month_status_grid(filtered),
        "countries": panels.top_countries(filtered),
        "listing": panels.recent_listing(filtered),
    }


def panel_rows(view: ExplorerView) -> DataFrame:
    """Every panel in one table: panel, month, label and n, with NULL where a panel has no month or label."""
    def rows(name: str, df: DataFrame, n: str, month: bool = False, label: str | None = None) -> DataFrame:
        return df.select(F.lit(name).alias("panel"), (F.col("month") if month else F.lit(None).cast("date")).alias("month"),
                         (F.col(label) if label else F.lit(None).cast("string")).alias("label"), F.col(n).cast("int").alias("n"))

    p = view.panels
    parts = [rows("monthly", p["monthly"], "trials_started", True), rows("last_months", p["last_months"], "trials_started", True),
             rows("status", p["status"], "n", label="overall_status"),
             rows("month_status", p["month_status"], "trials_started", True, "overall_status"),
             rows("pivot", p["pivot"], "trials_started", True, "overall_status"),
             rows("countries", p["countries"], "n", label="country"),
             rows("listing", panels.listing_ranks(view.filtered), "place", label="nct_id")]
    return union_all(parts)


def facets(t: DataFrame) -> dict[str, DataFrame]:
    return {"statuses": panels.facet_statuses(t), "study_types": panels.facet_study_types(t),
            "countries": panels.facet_countries(t)}


def explore(t: DataFrame, spec: FilterSpec) -> ExplorerView:
    """Apply an explicit selection once and derive every panel from it."""
    filtered = written_once(spec.apply(t))
    return ExplorerView(filtered, panel_set(filtered))


def default_view(t: DataFrame, spec: FilterSpec) -> ExplorerView:
    """The view with every offered status and study type selected (window from ``spec``).

    A NULL status shows as 'unknown', so it passes only when some study has the
    real status 'unknown'.  The table is read by the facets and by the filter,
    so it is written once (one row per study, far smaller than the landed rows).
    """
    t = written_once(t)
    f = facets(t)
    windowed = spec.apply(t).withColumn("_label", status_label("overall_status")).withColumn(
        "_type", type_label("study_type"))
    by_status = join_small(windowed, f["statuses"].withColumnRenamed("s", "_label"), "_label", "left_semi")
    by_type = join_small(by_status, f["study_types"].withColumnRenamed("t", "_type"), "_type", "left_semi")
    filtered = written_once(by_type.drop("_label", "_type"))
    return ExplorerView(filtered, panel_set(filtered))
