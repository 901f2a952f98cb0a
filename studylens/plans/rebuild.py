"""Rebuild the study table from the whole landing history, row by row.

The daily jobs refuse a run whole for one bad row, and apply runs as they land.  Here only
the bad rows and pages of a run are set aside, and each study gets its row of the greatest
run, so that a run that landed late overwrites nothing newer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import upsert
from ..operators.joins import written_once
from ..operators.quality import union_all
from ..schemas import ATTRIBUTES, KEY, STUDY_COLUMNS
from ..sources import pages as pg
from ..sources.warehouse import publish_snapshot
from . import ingest

BATCH = ["source", "run_id"]


def judged_keys(rows: DataFrame) -> DataFrame:
    """One row for each batch and study: its values, n_rows, and whether all its rows agree in them."""
    values = F.struct(*ATTRIBUTES)
    # Rows that are all equal have the same smallest and greatest values; no rows need be gathered to see it.
    found = rows.where(F.col(KEY).isNotNull()).groupBy(*BATCH, KEY).agg(
        F.min(values).alias("low"), F.max(values).alias("high"), F.count(F.lit(1)).alias("n_rows"))
    return found.select(*BATCH, KEY, "low.*", "n_rows", F.col("low").eqNullSafe(F.col("high")).alias("sound"))


def rebuild_study_table(current: DataFrame, loads: DataFrame, pages: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """The rebuilt table: the study columns, run_id, and how each row compares with ``current``.

    ``repair`` is 'added' for a study that ``current`` lacks, 'changed' if an attribute
    differs, else 'same'.  Of two runs with one number, the JSON run wins.  The views
    ``rebuilt_study_table`` and ``set_aside_rows`` (source, run_id, page_no, nct_id, n_rows,
    reason) are switched to the new tables when those are complete; ``current`` stays as it is.
    """
    landed = written_once(ingest.landed_rows(pages, runs))
    studies = pg.dedup_copies(landed.where("position is not null"))
    flat = upsert.clean_loads(loads)
    rows = flat.select(F.lit("loads").alias("source"), "run_id", *STUDY_COLUMNS).unionByName(
        studies.select(F.lit("pages").alias("source"), "run_id", *STUDY_COLUMNS))
    judged = written_once(judged_keys(rows))

    columns = [*BATCH, F.col("page_no").cast("bigint"), F.col(KEY).cast("string"), F.col("n_rows").cast("bigint"), "reason"]
    no_page, no_key, no_rows = (F.lit(None).alias(name) for name in ("page_no", KEY, "n_rows"))
    aside = union_all([part.select(*columns) for part in (
        landed.where("not valid").select(F.lit("pages").alias("source"), "run_id", "page_no", no_key, no_rows,
                                         F.lit("invalid page").alias("reason")).distinct(),
        rows.where(F.col(KEY).isNull()).groupBy(*BATCH).agg(F.count(F.lit(1)).alias("n_rows")).select(
            *BATCH, no_page, no_key, "n_rows", F.lit("null key").alias("reason")),
        judged.where("not sound").select(*BATCH, no_page, KEY, "n_rows", F.lit("rows differ").alias("reason")))])
    publish_snapshot(aside, root, "set_aside_rows")

    newest = upsert.latest_per_key(judged.where("sound"), [F.col("run_id"), F.col("source")])
    before = current.select(KEY, *[F.col(c).alias(f"prev_{c}") for c in ATTRIBUTES], F.lit(True).alias("known"))
    repair = (F.when(F.col("known").isNull(), "added").when(upsert.attributes_differ(), "changed").otherwise("same"))
    rebuilt = newest.join(before, KEY, "left").select(*STUDY_COLUMNS, "run_id", repair.alias("repair"))
    return publish_snapshot(rebuilt, root, "rebuilt_study_table")
