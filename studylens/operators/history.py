"""What the fold of flat batches did over time.

All reports start from :func:`upsert.applied_history`: the rows that accepted
batches applied, each next to the row it replaced.  Windows there are per key
and hold one row per accepted batch naming the key, so no window group grows
with the size of a run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import status_label
from ..schemas import ATTRIBUTES, KEY
from .joins import join_small, written_once
from .upsert import (accepted_rows, applied_history, apply_order, attributes_differ, batch_verdicts,
                     clean_loads, cut_at)


def run_load_summary(loads: DataFrame) -> DataFrame:
    """Per run: accepted, n_rows, and keys inserted, updated or unchanged when applied."""
    verdicts = batch_verdicts(clean_loads(loads))
    h = applied_history(loads)
    is_new = F.col("apply_seq") == 1
    changed = attributes_differ()
    per_run = h.groupBy("run_id").agg(
        F.count_if(is_new).alias("n_inserted"),
        F.count_if(~is_new & changed).alias("n_updated"),
        F.count_if(~is_new & ~changed).alias("n_unchanged"))
    out = verdicts.join(per_run, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id", "accepted", F.col("n_rows").cast("bigint").alias("n_rows"),
        *[F.when(F.col("accepted"), F.coalesce(F.col(c), zero)).otherwise(zero).cast("bigint").alias(c)
          for c in ("n_inserted", "n_updated", "n_unchanged")])


def load_change_log(loads: DataFrame) -> DataFrame:
    """Per accepted run, the keys it inserted or changed: run_id, loaded_at, nct_id, change.

    A reload with all seven attributes equal is not a change.
    """
    h = applied_history(loads)
    change = (F.when(F.col("apply_seq") == 1, F.lit("inserted"))
              .when(attributes_differ(), F.lit("updated")))
    return h.select("run_id", "loaded_at", KEY, change.alias("change")).where(F.col("change").isNotNull())


def _with_labels(h: DataFrame) -> DataFrame:
    return (h.withColumn("to_status", status_label("overall_status"))
            .withColumn("from_status", F.when(F.col("apply_seq") > 1, status_label("prev_overall_status"))))


def status_transitions(loads: DataFrame) -> DataFrame:
    """(from_status, to_status, n) over consecutive applied rows of each key with different labels."""
    h = _with_labels(applied_history(loads))
    moved = h.where((F.col("apply_seq") > 1) & (F.col("from_status") != F.col("to_status")))
    return moved.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))


def study_load_history(loads: DataFrame) -> DataFrame:
    """Per key: loads applied, first and last load time, and status changes."""
    h = _with_labels(applied_history(loads))
    changed = (F.col("apply_seq") > 1) & (F.col("from_status") != F.col("to_status"))
    return h.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(changed).alias("n_status_changes"))


def changed_studies(loads: DataFrame, since: _dt.datetime, until: _dt.datetime) -> DataFrame:
    """Keys inserted or altered between two table states; a reload with equal values is no change.

    One pass: the rows applied up to ``until`` are windowed per key, newest
    first; the newest row is the key's state at ``until`` and the newest row
    loaded by ``since`` (if any) its state at ``since``.  A batch is accepted or
    rejected whole and lands at one time, so cutting at ``until`` first does not
    change which batches count.  Window groups hold one row per accepted batch
    naming the key.
    """
    rows = clean_loads(cut_at(loads, until))
    applied = accepted_rows(rows, batch_verdicts(rows))
    w = Window.partitionBy(KEY).orderBy(*[c.desc() for c in apply_order()])
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.when(F.col("loaded_at") <= F.lit(since), F.struct(*[F.col(c).alias(c) for c in ATTRIBUTES]))
    states = applied.select(KEY, *ATTRIBUTES, F.row_number().over(w).alias("_rn"),
                            F.first(before, ignorenulls=True).over(whole).alias("_a"))
    newest = states.where(F.col("_rn") == 1).select(
        KEY, *ATTRIBUTES, *[F.col(f"_a.{c}").alias(f"a_{c}") for c in ATTRIBUTES], F.col("_a").isNull().alias("_new"))
    change = (F.when(F.col("_new"), F.lit("inserted"))
              .when(attributes_differ("", "a_"), F.lit("updated")))
    return newest.select(KEY, change.alias("change")).where(F.col("change").isNotNull())


def run_landings(loads: DataFrame) -> DataFrame:
    """One row per run: its load time and row count."""
    return loads.groupBy("run_id").agg(F.min("loaded_at").alias("loaded_at"),
                                       F.count(F.lit(1)).alias("n_rows"))


def late_landings(loads: DataFrame) -> DataFrame:
    """Runs that landed after a later-fetched run: n_overtaken = later runs that landed first.

    A run is late if any later run has an earlier load time, which a running minimum
    tells.  Only these few runs are then compared with the others to count them.  All
    of this reads one row per run; the loads table is only aggregated.
    """
    runs = written_once(run_landings(loads))
    later = Window.orderBy(F.col("run_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    late = runs.withColumn("_first", F.min("loaded_at").over(later)).where("_first < loaded_at").drop("_first")
    other = runs.select(F.col("run_id").alias("o_run_id"), F.col("loaded_at").alias("o_loaded_at"))
    pairs = join_small(other, late, (F.col("o_run_id") > F.col("run_id")) & (F.col("o_loaded_at") < F.col("loaded_at")))
    return (pairs.groupBy("run_id", "loaded_at", "n_rows")
            .agg(F.count(F.lit(1)).alias("n_overtaken")))


def study_versions(loads: DataFrame) -> DataFrame:
    """Every state a study has had, with the time span in which it was current.

    Applied rows with the same seven attributes as the row before belong to the same
    version.  ``valid_to`` is null for the newest version.  A version replaced by a batch
    with the same load time has no length, but stays.
    """
    changes = applied_history(loads).where((F.col("apply_seq") == 1) | attributes_differ())
    w = Window.partitionBy(KEY).orderBy(*apply_order())
    return changes.select(KEY, F.row_number().over(w).alias("version_no"), *ATTRIBUTES,
                          F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(w).alias("valid_to"))
