"""Keyed study table: validate landed batches and fold them by key.

A daily ingest lands one batch per run.  Applying the accepted batches one after
another (insert new keys, replace every attribute of known keys, stamp the load
time) leaves, for every key, the row of the *last* accepted batch that held it.
So the whole fold is one "latest row per key" pick over the accepted rows,
ordered by apply order; no batch-by-batch loop is needed, and the work is two
aggregations and one keyed shuffle however many runs there are.

Skew: a run may hold a large share of all rows (the initial backfill).  Batch
checks aggregate by (run, key) with map-side combine, and the run verdicts (one
row per run) are broadcast, so no task ever receives a whole run.  The pick per
key runs in a window whose groups hold at most one row per accepted run, because
accepted batches have unique keys; Spark also limits each group before the
shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null
from ..schemas import ATTRIBUTES, KEY, LOADED_AT, STUDY_COLUMNS
from .joins import join_small

BATCH = "run_id"


def clean_loads(loads: DataFrame) -> DataFrame:
    """'' becomes NULL in the eight text columns, as the bulk load did."""
    others = [c for c in loads.columns if c not in STUDY_COLUMNS]
    return loads.select(*others, *[blank_to_null(c).alias(c) for c in STUDY_COLUMNS])


def key_counts(rows: DataFrame, batch: str | list[str] = BATCH, key: str = KEY) -> DataFrame:
    """Rows per (batch, key); a NULL key is its own group."""
    batch_cols = [batch] if isinstance(batch, str) else list(batch)
    return rows.groupBy(*batch_cols, key).agg(F.count(F.lit(1)).alias("n"))


def batch_verdicts(rows: DataFrame, batch: str | list[str] = BATCH, key: str = KEY) -> DataFrame:
    """One row per batch: n_rows, n_null_key, n_dup_keys and ``accepted``.

    A batch is rejected whole when it holds a NULL key or a key on more than one
    row (verbatim repeats included), as a primary-key insert would fail.
    """
    batch_cols = [batch] if isinstance(batch, str) else list(batch)
    per_key = key_counts(rows, batch_cols, key)
    return (per_key.groupBy(*batch_cols)
            .agg(F.sum("n").alias("n_rows"),
                 F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("n_null_key"),
                 F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("n_dup_keys"))
            .withColumn("accepted", (F.col("n_null_key") == 0) & (F.col("n_dup_keys") == 0)))


def accepted_rows(rows: DataFrame, verdicts: DataFrame, batch: str | list[str] = BATCH) -> DataFrame:
    """Rows of accepted batches only; the verdict table is broadcast after a size check."""
    batch_cols = [batch] if isinstance(batch, str) else list(batch)
    ok = verdicts.where("accepted").select(*batch_cols)
    return join_small(rows, ok, batch_cols, "left_semi")


def latest_per_key(rows: DataFrame, order: list[Column], key: str = KEY) -> DataFrame:
    """The row with the greatest ``order`` per non-NULL key (``order`` must be unique per key).

    ``row_number() == 1`` lets Spark insert a group limit on both sides of the
    shuffle, so a hot key costs one row per map task, not all its rows.
    """
    w = Window.partitionBy(key).orderBy(*[o.desc() for o in order])
    return (rows.where(F.col(key).isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def apply_order() -> list[Column]:
    """Order in which flat batches are applied: load time, then run id."""
    return [F.col("loaded_at"), F.col(BATCH)]


def cut_at(loads: DataFrame, as_of: _dt.datetime | None) -> DataFrame:
    """Only the batches loaded by ``as_of`` (inclusive); pushed down to the scan."""
    if as_of is None:
        return loads
    return loads.where(F.col("loaded_at") <= F.lit(as_of))


def study_table(loads: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """The keyed study table T folded from every flat batch (optionally up to ``as_of``).

    One row per nct_id: the eight text columns and ``_loaded_at``.
    """
    rows = clean_loads(cut_at(loads, as_of))
    verdicts = batch_verdicts(rows)
    applied = accepted_rows(rows, verdicts)
    latest = latest_per_key(applied, apply_order())
    return latest.select(*STUDY_COLUMNS, F.col("loaded_at").alias(LOADED_AT))


def upsert(target: DataFrame, batch: DataFrame, loaded_at, key: str = KEY) -> DataFrame:
    """Apply one validated batch to a keyed table.

    New keys are inserted, matched keys get all seven attributes of the batch row
    (a NULL overwrites), every batch row is stamped ``loaded_at``, and keys absent
    from the batch keep their row.  Nothing is deleted.
    """
    stamped = batch.select(*STUDY_COLUMNS, F.lit(loaded_at).cast("timestamp").alias(LOADED_AT))
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.unionByName(stamped)


def applied_history(loads: DataFrame) -> DataFrame:
    """Every row applied by an accepted batch, with the row it replaced.

    Columns: the batch row, ``apply_seq`` (1 for a key's first application) and
    ``prev_<attr>`` for the seven attributes of the previously applied row
    (NULL when none).  Window groups are per key and hold one row per accepted
    batch that named it.
    """
    rows = clean_loads(loads)
    verdicts = batch_verdicts(rows)
    applied = accepted_rows(rows, verdicts)
    w = Window.partitionBy(KEY).orderBy(*apply_order())
    return applied.select("*", F.row_number().over(w).alias("apply_seq"),
                          *[F.lag(c).over(w).alias(f"prev_{c}") for c in ATTRIBUTES])


def attributes_differ(left_prefix: str = "", right_prefix: str = "prev_") -> Column:
    """True when any of the seven attributes differs, NULL compared as a value."""
    conds = [~F.col(f"{left_prefix}{c}").eqNullSafe(F.col(f"{right_prefix}{c}")) for c in ATTRIBUTES]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


# DuckDB SQL, used as an independent check: the landed rows with '' as NULL, and
# the runs whose batch is accepted.
CLEANED_AND_ACCEPTED_SQL = """
cleaned AS (
  SELECT run_id, row_no, loaded_at,
         NULLIF(nct_id, '') AS nct_id, NULLIF(condition, '') AS condition,
         NULLIF(brief_title, '') AS brief_title, NULLIF(overall_status, '') AS overall_status,
         NULLIF(study_type, '') AS study_type, NULLIF(start_date, '') AS start_date,
         NULLIF(location_country, '') AS location_country,
         NULLIF(last_update_post_date, '') AS last_update_post_date
  FROM study_loads {where}),
verdicts AS (
  SELECT run_id, count(*) AS n_rows,
         count(*) FILTER (WHERE nct_id IS NULL) = 0 AND count(*) = count(DISTINCT nct_id) AS accepted
  FROM cleaned GROUP BY run_id),
accepted AS (SELECT run_id FROM verdicts WHERE accepted)
"""

# DuckDB SQL computing T from study_loads.
STUDY_TABLE_SQL = "WITH " + CLEANED_AND_ACCEPTED_SQL + """,
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY nct_id ORDER BY loaded_at DESC, run_id DESC) AS rn
  FROM cleaned c WHERE run_id IN (SELECT run_id FROM accepted))
SELECT nct_id, condition, brief_title, overall_status, study_type, start_date,
       location_country, last_update_post_date, loaded_at AS _loaded_at
FROM ranked WHERE rn = 1
"""


def study_table_sql(as_of_literal: str | None = None) -> str:
    where = "" if as_of_literal is None else f"WHERE loaded_at <= TIMESTAMPTZ '{as_of_literal}'"
    return STUDY_TABLE_SQL.format(where=where)
