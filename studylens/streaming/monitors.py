"""Live monitors over landing streams, restartable from their checkpoints.

Keyed state lives in Spark's state store (checkpointed, partitioned by key), so
no micro-batch rereads earlier data.  Each monitor writes, per micro-batch, the
rows its aggregation changed to an append-only update log tagged with the
batch's epoch; the current answer is the newest update of every key.  A
micro-batch replayed after a failure appends the same rows again under the same
epoch, which the read-back ignores, so a restart never counts a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import documents as doc
from ..functions.dates import parse_full_date
from ..functions.labels import status_label
from ..schemas import STUDY_LOADS, STUDY_PAGES
from ..sources.pages import few_pages_at_once
from ..sources.tables import read_if_there


def file_stream(spark: SparkSession, landing: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(landing)


def log_updates(path: str):
    """``foreachBatch`` handler appending a micro-batch's changed rows with its epoch."""
    def handle(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch).cast("bigint")).write.mode("append").parquet(path)
    return handle


def run_to_end(stream: DataFrame, mode: str, handler, checkpoint: str) -> None:
    """Process everything landed so far, then stop (restartable from ``checkpoint``)."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def newest_updates(spark: SparkSession, path: str, schema, keys: list[str]) -> DataFrame:
    """Current value of every key: its row from the newest epoch in the update log."""
    log = read_if_there(spark, path, f"{schema}, _epoch bigint")
    w = Window.partitionBy(*keys).orderBy(F.col("_epoch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_epoch")


# --- flat-load quality ---------------------------------------------------------------

def run_totals(rows: DataFrame) -> DataFrame:
    """Additive per-run counts: rows, NULL keys, blank statuses, unparsable start dates."""
    s = F.col("start_date")
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("nct_id").isNull()).alias("n_null_key"),
        F.count_if(F.col("overall_status").isNull() | (F.col("overall_status") == F.lit(""))).alias("n_blank_status"),
        F.count_if(s.isNotNull() & (s != F.lit("")) & parse_full_date(s).isNull()).alias("n_bad_start"))


def key_totals(rows: DataFrame) -> DataFrame:
    """Rows per (run, key) for non-NULL keys; a key is repeated once its count passes 1."""
    return rows.where(F.col("nct_id").isNotNull()).groupBy("run_id", "nct_id").agg(
        F.count(F.lit(1)).alias("n"))


def run_quality_monitor(spark: SparkSession, landing: str, root: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Per-run row, key and value defects of the flat loads landed so far.

    Two checkpointed streaming aggregations: per run (additive counts) and per
    (run, key) (to find repeated keys).  A repeated key is recorded when its
    count first exceeds 1; the report counts distinct recorded keys per run.
    """
    def rows() -> DataFrame:
        return file_stream(spark, landing, STUDY_LOADS, files_per_trigger)

    log_dups = log_updates(f"{root}/dup_keys")

    def record_repeated(batch: DataFrame, epoch: int) -> None:
        log_dups(batch.where("n > 1"), epoch)

    run_to_end(run_totals(rows()), "update", log_updates(f"{root}/run_totals"), f"{root}/cp_run_totals")
    run_to_end(key_totals(rows()), "update", record_repeated, f"{root}/cp_key_totals")
    totals = newest_updates(spark, f"{root}/run_totals", "run_id bigint, n_rows bigint, n_null_key bigint, "
                            "n_blank_status bigint, n_bad_start bigint", ["run_id"])
    dups = (read_if_there(spark, f"{root}/dup_keys", "run_id bigint, nct_id string").distinct()
            .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_dup_keys")))
    return (totals.join(dups, "run_id", "left")
            .select("run_id", "n_rows", "n_null_key",
                    F.coalesce("n_dup_keys", F.lit(0)).cast("bigint").alias("n_dup_keys"),
                    "n_blank_status", "n_bad_start"))


# --- status distribution by newest row per study ----------------------------------------

NEWEST = "nct_id string, newest struct<loaded_at: timestamp, run_id: bigint, row_no: int, label: string>"


def status_distribution_monitor(spark: SparkSession, landing: str, root: str,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Studies per status label, each study counted once under its newest landed row.

    The newest row of each study is a running maximum in the state store.  Each
    micro-batch logs the studies it saw; a study's greatest logged row is its newest,
    so rows logged twice change nothing.
    """
    rows = (file_stream(spark, landing, STUDY_LOADS, files_per_trigger)
            .where(F.col("nct_id").isNotNull())
            .select("nct_id", F.struct("loaded_at", "run_id", "row_no",
                                       status_label("overall_status").alias("label")).alias("newest")))
    run_to_end(rows.groupBy("nct_id").agg(F.max("newest").alias("newest")), "update",
               log_updates(f"{root}/newest_rows"), f"{root}/cp_newest_rows")
    log = read_if_there(spark, f"{root}/newest_rows", NEWEST)
    return (log.groupBy("nct_id").agg(F.max("newest").alias("newest"))
            .groupBy(F.col("newest.label").alias("overall_status")).agg(F.count(F.lit(1)).alias("n")))


# --- JSON page landings ---------------------------------------------------------------------

def page_landing_monitor(spark: SparkSession, landing: str, root: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Per JSON run: distinct pages, bad pages and first landing time, as pages arrive.

    Duplicate landings of a page are dropped by key in the state store, across
    micro-batches; the per-run aggregation then counts each page once.
    """
    doc.allow_repeated_keys(spark)
    pages = (file_stream(spark, landing, STUDY_PAGES, files_per_trigger)
             .select("run_id", "page_no", "landed_at", doc.parse_body("body").isNull().alias("bad"))
             .dropDuplicates(["run_id", "page_no"]))
    per_run = pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if("bad").alias("n_bad"),
        F.min("landed_at").alias("first_landed_at"))
    with few_pages_at_once(spark):
        run_to_end(per_run, "update", log_updates(f"{root}/runs"), f"{root}/cp_runs")
    return newest_updates(spark, f"{root}/runs",
                          "run_id bigint, n_pages bigint, n_bad bigint, first_landed_at timestamp", ["run_id"])
