"""Nightly load of flat batches: validate, record rejects, fold, publish, dedup.

The key check runs per batch before anything is written; rejected batches are
recorded with their reason and never touch the table.  The folded table and the
deduplicated snapshot are each written to a new folder and only then made
current, so a failed night leaves the previous state in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import upsert
from ..operators.joins import written_once
from ..schemas import LOADED_AT, STUDY_COLUMNS
from ..sources.warehouse import publish_snapshot

STUDY_TABLE_NAME = "study_table"
SNAPSHOT_NAME = "study_snapshot"
REJECTED_NAME = "rejected_batches"


def rejection_reason():
    return (F.when(F.col("n_null_key") > 0, F.lit("null key"))
            .when(F.col("n_dup_keys") > 0, F.lit("repeated key")))


def fold_flat_batches(loads: DataFrame, root: str) -> DataFrame:
    """Fold every flat batch into the keyed table T and publish it; return T as written."""
    rows = upsert.clean_loads(loads)
    verdicts = written_once(upsert.batch_verdicts(rows))
    rejected = verdicts.where(~F.col("accepted")).select(
        "run_id", "n_rows", "n_null_key", "n_dup_keys", rejection_reason().alias("reason"))
    publish_snapshot(rejected, root, REJECTED_NAME, partitions=1)
    applied = upsert.accepted_rows(rows, verdicts)
    t = upsert.latest_per_key(applied, upsert.apply_order()).select(
        *STUDY_COLUMNS, F.col("loaded_at").alias(LOADED_AT))
    return publish_snapshot(t, root, STUDY_TABLE_NAME)


def latest_rows(loads: DataFrame) -> DataFrame:
    """Newest landed row per key across all flat rows, exactly as stored (no batch rejection).

    Ties on load time go to the greater run id, then the greater row number; rows
    equal in both are identical copies, so the pick is unique.
    """
    order = [F.col("loaded_at"), F.col("run_id"), F.col("row_no")]
    return (upsert.latest_per_key(loads, order)
            .select(*STUDY_COLUMNS, F.col("loaded_at").alias(LOADED_AT)))


def dedup_snapshot(loads: DataFrame, root: str) -> DataFrame:
    """Replace the deduplicated snapshot whole, in one switch; return it as written."""
    return publish_snapshot(latest_rows(loads), root, SNAPSHOT_NAME)
