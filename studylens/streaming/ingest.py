"""Streaming form of the daily ingest: fold landed runs into the table as pages arrive.

Pages may arrive in any order, and a run's pages may be spread over many micro-batches.
So a micro-batch judges no run: it parses its pages and adds their rows to a store.  Then
the runs that got new rows are judged again, by the rules of the batch job
(:mod:`studylens.plans.ingest`), and the history of the studies they name is worked out
anew.  Runs and studies that nothing new touches are neither judged nor written.

The history of a study is the row of every accepted run that named it, with what the run
changed.  Its newest row is the study's row in the table, and the changes are the change
feed.  A late page can correct both: the newest history of a study replaces the older ones.

A micro-batch that is replayed after a failure, a page that lands twice and a new
checkpoint over an old store add copies of rows, which count once.  Load times come from
the landing, not from the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import upsert
from ..operators.joins import join_small, written_once
from ..plans import ingest
from ..schemas import ATTRIBUTES, KEY, LOADED_AT, STUDY_COLUMNS, STUDY_PAGES
from ..sources import durable
from ..sources import pages as pg
from ..sources.tables import read_if_there

STORED = ("run_id bigint, page_no bigint, position int, landed_at timestamp, valid boolean, "
          + ", ".join(f"{c} string" for c in STUDY_COLUMNS))
VERDICTS = ("run_id bigint, n_stored bigint, run_landed_at timestamp, last_page bigint, n_rows bigint, accepted boolean, "
            "reason string")
HISTORY = (", ".join(f"{c} string" for c in STUDY_COLUMNS)
           + ", run_id bigint, run_landed_at timestamp, change string, version bigint")
# From so many parts on, the history is written anew without what later parts have replaced.
MOST_PARTS = 50


def page_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed page files as a stream with the declared page schema."""
    r = spark.readStream.schema(STUDY_PAGES)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(landing)


def store_new_pages(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                    files_per_trigger: int | None = None) -> None:
    """Parse every landed page not yet read into the store, then stop."""
    def add(batch: DataFrame, _: int) -> None:
        ingest.parsed_rows(batch).write.mode("append").parquet(_store(state_root))

    with pg.few_pages_at_once(spark):
        (page_stream(spark, landing, files_per_trigger).writeStream
         .foreachBatch(add).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())


def _store(state_root: str) -> str:
    return f"{state_root.rstrip('/')}/pages"


def _judged(rows: DataFrame, runs: DataFrame, changed: DataFrame) -> DataFrame:
    """A verdict for each run whose stored rows are given."""
    limits, n_caps = pg.page_limits(rows, runs)
    capped = join_small(rows, limits, "run_id", "left", rows=n_caps).where("last_page is null or page_no <= last_page")
    _, verdicts = ingest.run_batches(rows, runs, capped.drop("landed_at", "last_page"))
    return verdicts.join(limits, "run_id", "left").join(changed, "run_id").select(
        "run_id", "n_stored", "run_landed_at", "last_page", F.col("n_rows").cast("bigint").alias("n_rows"), "accepted", "reason")


def _with_changes(applied: DataFrame, before: DataFrame) -> DataFrame:
    """The applied rows with what each changed, compared with the row before it or with ``before``."""
    first = before.select(*STUDY_COLUMNS, F.lit(None).cast("bigint").alias("run_id"),
                          F.lit(None).cast("timestamp").alias("run_landed_at"))
    w = Window.partitionBy(KEY).orderBy(F.col("run_landed_at").asc_nulls_first(), "run_id")
    rows = first.unionByName(applied).select("*", F.row_number().over(w).alias("_seq"),
                                             *[F.lag(c).over(w).alias(f"prev_{c}") for c in ATTRIBUTES])
    change = F.when(F.col("_seq") == 1, F.lit("inserted")).when(upsert.attributes_differ(), F.lit("updated"))
    return rows.where("run_id is not null").select(*STUDY_COLUMNS, "run_id", "run_landed_at", change.alias("change"))


def fold_stored_runs(spark: SparkSession, state_root: str, runs: DataFrame, initial_table: DataFrame) -> int:
    """Judge the runs that got new rows and renew the history of their studies; returns the number of those runs."""
    stored = read_if_there(spark, _store(state_root), STORED)
    seen = durable.read(spark, state_root, "run_verdicts", VERDICTS)
    counts = stored.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_stored"))
    changed = written_once(counts.join(seen, ["run_id", "n_stored"], "left_anti"))
    n, first, last = changed.agg(F.count(F.lit(1)), F.min("run_id"), F.max("run_id")).first()
    if not n:
        return 0
    # The bounds reach the scan, which skips the files of other runs.
    rows = written_once(join_small(stored.where(F.col("run_id").between(first, last)), changed.select("run_id"),
                                   "run_id", "left_semi", rows=n))
    verdicts = written_once(join_small(seen, changed.select("run_id"), "run_id", "left_anti", rows=n)
                            .unionByName(_judged(rows, runs, changed)))
    keys = written_once(rows.where(F.col(KEY).isNotNull()).select(KEY).distinct())
    n_keys, n_runs = keys.count(), verdicts.count()
    named = join_small(stored.where("position is not null"), keys, KEY, "left_semi", rows=n_keys)
    accepted = verdicts.where("accepted").select("run_id", "run_landed_at", "last_page")
    applied = pg.dedup_copies(join_small(named, accepted, "run_id", rows=n_runs)
                              .where("last_page is null or page_no <= last_page")).select(
        *STUDY_COLUMNS, "run_id", "run_landed_at")
    history = written_once(_with_changes(applied, join_small(initial_table, keys, KEY, "left_semi", rows=n_keys)))
    # A study that no accepted run names any more gets a row without a run.
    gone = keys.join(history.select(KEY), KEY, "left_anti")
    version = durable.version(spark, state_root) + 1
    renewed = history.unionByName(gone, allowMissingColumns=True).withColumn("version", F.lit(version).cast("bigint"))
    durable.commit(spark, state_root, {"run_verdicts": durable.write(verdicts, state_root, "run_verdicts")},
                   {"history": durable.write(renewed, state_root, "history")})
    if durable.parts(spark, state_root, "history") >= MOST_PARTS:
        durable.commit(spark, state_root, {"history": durable.write(study_history(spark, state_root), state_root, "history")})
    return n


def study_history(spark: SparkSession, state_root: str) -> DataFrame:
    """The row of every accepted run for every study it names, with ``change`` (null if it changed nothing)."""
    rows = durable.read(spark, state_root, "history", HISTORY)
    newest = F.max("version").over(Window.partitionBy(KEY))
    return rows.withColumn("_newest", newest).where("version = _newest and run_id is not null").drop("_newest")


def change_feed(spark: SparkSession, state_root: str) -> DataFrame:
    """run_id, nct_id, change and changed_at of every study that an applied run inserted or updated."""
    return study_history(spark, state_root).where("change is not null").select(
        "run_id", KEY, "change", F.col("run_landed_at").alias("changed_at"))


def refused_runs(spark: SparkSession, state_root: str) -> DataFrame:
    """run_id, n_rows and reason of the runs that were not applied."""
    return durable.read(spark, state_root, "run_verdicts", VERDICTS).where("not accepted").select("run_id", "n_rows", "reason")


def current_table(spark: SparkSession, state_root: str, initial_table: DataFrame) -> DataFrame:
    """The initial table after all runs applied so far."""
    applied = study_history(spark, state_root).select(
        *STUDY_COLUMNS, F.col("run_landed_at").alias(LOADED_AT), F.col("run_id").alias("_run"))
    initial = initial_table.select(*STUDY_COLUMNS, LOADED_AT, F.lit(None).cast("bigint").alias("_run"))
    # Every applied run comes after the initial table, whatever its load time.
    order = [F.col("_run").isNotNull(), F.col(LOADED_AT), F.col("_run")]
    return upsert.latest_per_key(initial.unionByName(applied), order).select(*STUDY_COLUMNS, LOADED_AT)


def run_incremental_ingest(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                           runs: DataFrame, initial_table: DataFrame,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Take in every landed page not yet read, then stop; return the current table.

    Safe to call again at any time: with nothing new it changes nothing.  All calls over
    one ``state_root`` start from the same initial table.
    """
    store_new_pages(spark, landing, state_root, checkpoint, files_per_trigger)
    fold_stored_runs(spark, state_root, runs, initial_table)
    refused_runs(spark, state_root).createOrReplaceTempView("refused_runs")
    return current_table(spark, state_root, initial_table)
