"""Model build and model tests: the staging model and four marts as named tables.

The folded table is written once as a snapshot and every model is built from
that snapshot, so the fold is not recomputed five times and a lost executor
recomputes from the written table, not from the landed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import marts, quality
from ..sources.warehouse import (MARTS_NAMESPACE, STAGING_NAMESPACE, ensure_namespace,
                                 publish_snapshot, publish_table)

MART_BUILDERS = {
    "mart_monthly_keyword": lambda t: marts.mart_monthly_keyword(marts.staging_model(t)),
    "mart_status_distribution": marts.mart_status_distribution,
    "mart_starts_by_status_month": marts.mart_starts_by_status_month,
    "mart_countries": marts.mart_countries,
}

# Declared column checks: (model, column, test).
DECLARED_CHECKS = [
    ("staging_model", "nct_id", "not_null"),
    ("staging_model", "nct_id", "unique"),
    ("mart_status_distribution", "overall_status", "not_null"),
    ("mart_status_distribution", "n", "not_null"),
    ("mart_countries", "country", "not_null"),
    ("mart_countries", "n", "not_null"),
    ("mart_starts_by_status_month", "month", "not_null"),
    ("mart_starts_by_status_month", "overall_status", "not_null"),
    ("mart_starts_by_status_month", "trials_started", "not_null"),
]


class ModelCheckFailed(Exception):
    """Raised when a declared model check finds failing rows."""


def model_tables(t: DataFrame) -> dict[str, DataFrame]:
    """Every model as a DataFrame over T (not written)."""
    out = {"staging_model": marts.staging_model(t)}
    out.update({name: build(t) for name, build in MART_BUILDERS.items()})
    return out


def build_models(t: DataFrame, root: str, staging_ns: str = STAGING_NAMESPACE,
                 marts_ns: str = MARTS_NAMESPACE) -> dict[str, str]:
    """Publish the staging model and the marts, rebuilt whole; returns model -> table name."""
    spark = t.sparkSession
    snap = publish_snapshot(t, root, "study_table")
    ensure_namespace(spark, staging_ns, f"{root}/{staging_ns}")
    ensure_namespace(spark, marts_ns, f"{root}/{marts_ns}")
    names = {}
    for model, df in model_tables(snap).items():
        ns = staging_ns if model == "staging_model" else marts_ns
        publish_table(df, ns, model, root)
        names[model] = f"{ns}.{model}"
    return names


def model_row_counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    return quality.union_all([spark.table(full).agg(F.count(F.lit(1)).alias("rows"))
                              .select(F.lit(model).alias("model"), "rows") for model, full in names.items()])


def check_report(frames: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """(model, column_name, test, failures) for each declared check."""
    parts = []
    for model, column, test in checks:
        df = frames[model]
        if test == "not_null":
            r = quality.null_counts(df, model, [column])
        else:
            r = quality.unique_failures(df, model, column)
        parts.append(r.select("model", "column_name", F.lit(test).alias("test"), "failures"))
    return quality.union_all(parts)


def assert_checks_pass(report: DataFrame) -> DataFrame:
    """Fail the job when any check has failures; the report is one row per check."""
    failing = report.where(F.col("failures") > 0).collect()
    if failing:
        raise ModelCheckFailed("; ".join(f"{r.model}.{r.column_name} {r.test}: {r.failures}" for r in failing))
    return report


def not_null_report(t: DataFrame) -> DataFrame:
    """Declared not-null checks as NULL counts per column (without failing)."""
    frames = model_tables(t)
    checks = [c for c in DECLARED_CHECKS if c[2] == "not_null"]
    return quality.union_all([quality.null_counts(frames[m], m, [c]) for m, c, _ in checks])


def _model_sql() -> dict[str, str]:
    return {"staging_model": marts.STAGING_MODEL_SQL,
            "mart_monthly_keyword": marts.MART_MONTHLY_KEYWORD_SQL,
            "mart_status_distribution": marts.MART_STATUS_DISTRIBUTION_SQL,
            "mart_starts_by_status_month": marts.MART_STARTS_BY_STATUS_MONTH_SQL,
            "mart_countries": marts.MART_COUNTRIES_SQL}


# DuckDB SQL: rows per published model.
BUILD_MODELS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, count(*) AS rows FROM ({sql})" for m, sql in _model_sql().items())

# DuckDB SQL: NULL counts of the declared not-null columns.
CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures "
    f"FROM ({_model_sql()[m]})" for m, c, t in DECLARED_CHECKS if t == "not_null")

# DuckDB SQL: failures of all nine declared checks.
TEST_MODELS_SQL = " UNION ALL ".join(
    (f"SELECT '{m}' AS model, '{c}' AS column_name, 'not_null' AS test, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM ({_model_sql()[m]})") if t == "not_null" else
    (f"SELECT '{m}' AS model, '{c}' AS column_name, 'unique' AS test, count(*) AS failures FROM "
     f"(SELECT {c} FROM ({_model_sql()[m]}) WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
    for m, c, t in DECLARED_CHECKS)
