"""The nightly job: one durable study table from all landed runs, and every model built and checked from it.

Only what has landed since the last night is read: new page files come in through the
streaming ingest, and the flat history is folded again only if a flat run has got new rows.
All tables are written first and checked as written.  One commit then switches readers to
them, so a night that fails leaves yesterday's tables in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import upsert
from ..operators.quality import union_all
from ..schemas import STUDY_TABLE
from ..sources import durable
from ..streaming import ingest
from . import models
from .load import rejection_reason

FLAT_RUNS = "run_id bigint, n_landed bigint, n_rows bigint, accepted boolean, reason string"
STATE = "ingested bigint"


def _flat_table(spark: SparkSession, root: str, loads: DataFrame) -> tuple[dict[str, tuple[str, str]], DataFrame]:
    """What was written because flat runs have changed, and the table after all flat runs."""
    landed = loads.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_landed"))
    seen = durable.read(spark, root, "flat_runs", FLAT_RUNS)
    if landed.join(seen, ["run_id", "n_landed"], "left_anti").isEmpty():
        return {}, durable.read(spark, root, "flat_table", STUDY_TABLE)
    rows = upsert.batch_verdicts(upsert.clean_loads(loads)).join(landed, "run_id").select(
        "run_id", "n_landed", F.col("n_rows").cast("bigint").alias("n_rows"), "accepted", rejection_reason().alias("reason"))
    written = {"flat_runs": durable.write(rows, root, "flat_runs"),
               "flat_table": durable.write(upsert.study_table(loads), root, "flat_table")}
    return written, durable.read_written(spark, root, written["flat_table"])


def nightly_refresh(spark: SparkSession, root: str, loads: DataFrame, landing: str, runs: DataFrame) -> bool:
    """Bring all tables below ``root`` up to date; returns whether anything new had landed.

    ``landing`` is the path of the landed page files.  The tables are study_table and
    study_snapshot (the same rows, which are unique by study), quarantined_runs, the
    staging model and the marts.  A failed model check raises an error before readers see
    the tables.
    """
    state = f"{root.rstrip('/')}/ingest"
    written, flat = _flat_table(spark, root, loads)
    ingest.store_new_pages(spark, landing, state, f"{state}/checkpoint")
    ingest.fold_stored_runs(spark, state, runs, flat)
    ingested = durable.version(spark, state)
    last = durable.read(spark, root, "refreshed", STATE).first()
    if not written and last and last["ingested"] == ingested:
        return False

    def put(name: str, df: DataFrame) -> DataFrame:
        written[name] = durable.write(df, root, name)
        return durable.read_written(spark, root, written[name])

    table = put("study_table", ingest.current_table(spark, state, flat))
    written["study_snapshot"] = written["study_table"]
    flat_runs = (durable.read_written(spark, root, written["flat_runs"]) if "flat_runs" in written
                 else durable.read(spark, root, "flat_runs"))
    put("quarantined_runs", union_all([
        flat_runs.where("not accepted").select(F.lit("loads").alias("source"), "run_id", "n_rows", "reason"),
        ingest.refused_runs(spark, state).select(F.lit("pages").alias("source"), "run_id", "n_rows", "reason")]))
    built = {name: put(name, model) for name, model in models.model_tables(table).items()}
    models.assert_checks_pass(put("model_checks", models.check_report(built)))
    put("refreshed", spark.createDataFrame([(ingested,)], STATE))
    durable.commit(spark, root, written)
    return True


def mart_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the published marts in one table: mart, month, label and n."""
    def rows(mart: str, n: str, month: str | None = None, label: str | None = None) -> DataFrame:
        return durable.read(spark, root, mart).select(
            F.lit(mart).alias("mart"), (F.col(month) if month else F.lit(None)).cast("date").alias("month"),
            (F.col(label) if label else F.lit(None)).cast("string").alias("label"), F.col(n).cast("bigint").alias("n"))

    return union_all([rows("mart_monthly_keyword", "trials_started", "month"),
                      rows("mart_status_distribution", "n", None, "overall_status"),
                      rows("mart_starts_by_status_month", "trials_started", "month", "overall_status"),
                      rows("mart_countries", "n", None, "country")])
