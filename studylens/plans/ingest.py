"""Daily ingest of landed JSON pages onto the keyed study table.

Each run's pages are capped, flattened, validated and applied in landing order
(earliest landed page, then run id), after the table as it stands.  As with the
flat fold, applying runs one by one equals picking, per key, the row of the last
accepted run that holds it (or the table's row when none does), so all runs are
applied in one keyed pick.

A run is rejected whole when a kept page is not valid JSON or its studies have a
NULL or repeated key.  Rejected runs are quarantined with their reason; the
table and its deduplicated snapshot are written to a new version folder and only
then made current.  Load times come from the landing, never from the clock, so
rerunning the job yields the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import documents as doc
from ..operators import upsert
from ..operators.joins import join_small, written_once
from ..schemas import KEY, LOADED_AT, STUDY_COLUMNS
from ..sources import pages as pg
from ..sources.warehouse import publish_snapshot


@dataclass
class IngestResult:
    table: DataFrame
    snapshot: DataFrame
    quarantine: DataFrame


def run_landing_times(pages: DataFrame) -> DataFrame:
    """(run_id, run_landed_at): the earliest landed_at of every run's page rows."""
    return pages.groupBy("run_id").agg(F.min("landed_at").alias("run_landed_at"))


def landed_rows(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Kept pages parsed once: one row per study, plus one row for a page without studies.

    Columns: run_id, page_no, valid, position (NULL on a page's own row) and the
    eight flat study columns.  Both the page checks and the study batch read
    this, so every body is parsed a single time.
    """
    return parsed_rows(pg.apply_page_cap(pages, runs)).drop("landed_at")


def parsed_rows(pages: DataFrame) -> DataFrame:
    """The same for all given pages, with landed_at."""
    docs = pg.parsed_pages(pages).select(
        "run_id", "page_no", "landed_at", "valid",
        F.posexplode_outer(doc.page_studies("page")).alias("position", "study"))
    return pg.flatten_documents(docs, extra=["landed_at", "valid"])


def run_batches(pages: DataFrame, runs: DataFrame, landed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Flattened studies of each run's kept pages, and one verdict row per run.

    Verdict columns: run_id, run_landed_at, n_pages_kept, n_bad_pages, n_rows,
    n_null_key, n_dup_keys, accepted, reason.  ``landed`` is
    :func:`landed_rows` when the caller has already built it.
    """
    landed = landed_rows(pages, runs) if landed is None else landed
    page_status = (landed.select("run_id", "page_no", "valid").distinct()
                   .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_pages_kept"),
                                          F.count_if(~F.col("valid")).alias("n_bad_pages")))
    studies = pg.dedup_copies(landed.where(F.col("position").isNotNull()).drop("valid"))
    keys = upsert.batch_verdicts(studies).drop("accepted")
    verdicts = (run_landing_times(pages).join(page_status, "run_id", "left").join(keys, "run_id", "left")
                .select("run_id", "run_landed_at",
                        F.coalesce("n_pages_kept", F.lit(0)).alias("n_pages_kept"),
                        F.coalesce("n_bad_pages", F.lit(0)).alias("n_bad_pages"),
                        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                        F.coalesce("n_null_key", F.lit(0)).alias("n_null_key"),
                        F.coalesce("n_dup_keys", F.lit(0)).alias("n_dup_keys")))
    reason = (F.when(F.col("n_bad_pages") > 0, F.lit("invalid page"))
              .when(F.col("n_null_key") > 0, F.lit("null key"))
              .when(F.col("n_dup_keys") > 0, F.lit("repeated key")))
    verdicts = verdicts.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return studies, verdicts


def apply_runs(table: DataFrame, studies: DataFrame, verdicts: DataFrame, n_runs: int | None = None) -> DataFrame:
    """The table after applying every accepted run's studies in landing order.

    ``verdicts`` has one row per run; pass ``n_runs`` when it is already counted.
    """
    ok = verdicts.where("accepted").select("run_id", "run_landed_at")
    batch = join_small(studies, ok, "run_id", "inner", rows=n_runs)
    incoming = batch.select(*STUDY_COLUMNS, F.col("run_landed_at").alias(LOADED_AT),
                            F.lit(1).alias("_phase"), F.col("run_landed_at").alias("_at"),
                            F.col("run_id").alias("_run"))
    current = table.select(*STUDY_COLUMNS, LOADED_AT, F.lit(0).alias("_phase"),
                           F.lit(None).cast("timestamp").alias("_at"), F.lit(None).cast("bigint").alias("_run"))
    order = [F.col("_phase"), F.col("_at"), F.col("_run")]
    return upsert.latest_per_key(current.unionByName(incoming), order, KEY).select(*STUDY_COLUMNS, LOADED_AT)


def ingest_pages(table: DataFrame, pages: DataFrame, runs: DataFrame, root: str) -> IngestResult:
    """Cap, flatten, validate and apply every landed JSON run; publish table, snapshot and quarantine."""
    # The parsed batch feeds the page checks, the key checks and the apply step;
    # keep it rather than parsing every page body again.
    landed = written_once(landed_rows(pages, runs))
    studies, verdicts = run_batches(pages, runs, landed)
    verdicts = written_once(verdicts)
    n_runs = verdicts.count()
    quarantine = publish_snapshot(verdicts.where(~F.col("accepted")), root, "quarantined_runs", partitions=1)
    new_table = apply_runs(table, studies, verdicts, n_runs)
    written = publish_snapshot(new_table, f"{root.rstrip('/')}/versions", "study_table")
    # The table is keyed, so its deduplicated snapshot is the same committed
    # folder; both names switch to it together, after the write succeeded.
    written.createOrReplaceTempView("study_snapshot")
    return IngestResult(written, written, quarantine)


def page_run_summary(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per JSON run: distinct pages, pages kept under the cap, bad kept pages, studies, acceptance."""
    _, verdicts = run_batches(pages, runs)
    landed = pages.groupBy("run_id").agg(
        F.countDistinct("page_no").alias("n_pages"), F.min("landed_at").alias("first_landed_at"))
    return landed.join(verdicts, "run_id").select(
        "run_id", F.col("n_pages").cast("bigint"), F.col("n_pages_kept").cast("bigint").alias("n_kept"),
        F.col("n_bad_pages").cast("bigint").alias("n_bad"),
        (F.col("n_rows") - 0).cast("bigint").alias("n_studies"), "first_landed_at", "accepted")
