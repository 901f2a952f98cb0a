"""Data-quality checks and column profiles.

Every check is an aggregation with map-side combine: a NULL key or a hot value
held by a third of all rows reduces to one partial row per task before the
shuffle, so checks stay cheap at any size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_class, parse_full_date
from ..functions.text import strip_unicode
from ..schemas import KEY, STUDY_COLUMNS
from .upsert import key_counts

DATE_COLUMNS = ("start_date", "last_update_post_date")


def key_violations(rows: DataFrame, batch: str = "run_id", key: str = KEY) -> DataFrame:
    """NULL and repeated keys per batch: (batch, key, n).

    A NULL key gives one row with the number of NULL-key rows; a key on more than
    one row gives its row count (verbatim repeats included).
    """
    c = key_counts(rows, batch, key)
    return (c.where(F.col(key).isNull() | (F.col("n") > 1))
            .select(batch, key, F.col("n").cast("int").alias("n")))


class RejectedBatches(Exception):
    """Raised when a batch holds NULL or repeated keys and must not be written."""


def assert_valid_batches(rows: DataFrame, batch: str = "run_id", key: str = KEY) -> None:
    """Refuse a load before any write when any batch has a key violation."""
    bad = key_violations(rows, batch, key).select(batch).distinct().limit(20).collect()
    if bad:
        raise RejectedBatches(f"{len(bad)}+ batch(es) with NULL or repeated {key}: "
                              + ", ".join(str(r[0]) for r in bad))


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """(model, column_name, failures) for each column: rows where it is NULL."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                 F.col(c).cast("bigint").alias("failures")) for c in columns])).alias("r"))
    return stacked.select("r.*")


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """(value, n_records) for non-NULL values on more than one row."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def unique_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    """(model, column_name, failures): number of distinct values seen more than once."""
    return duplicate_values(df, column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.col("failures").cast("bigint"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_profile(rows: DataFrame, columns: list[str] = STUDY_COLUMNS,
                   date_columns: tuple[str, ...] = DATE_COLUMNS) -> DataFrame:
    """NULL, blank, padded, unparsable-date and distinct counts per text column.

    The columns are unpivoted to (column_name, value) and counted per distinct
    value first; that partial count combines map-side, so a common value costs
    one row per task.  The second aggregation runs over distinct values only.
    """
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("r")
    ).select("r.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    padded = v.isNotNull() & (v != F.lit("")) & (strip_unicode(v) != v)
    bad_date = (F.col("column_name").isin(list(date_columns)) & v.isNotNull() & (v != F.lit(""))
                & parse_full_date(v).isNull())
    out = per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(v == F.lit(""), F.col("n"))), F.lit(0)).alias("n_blank"),
        F.coalesce(F.sum(F.when(padded, F.col("n"))), F.lit(0)).alias("n_padded"),
        F.coalesce(F.sum(F.when(bad_date, F.col("n"))), F.lit(0)).alias("n_bad_date"),
        F.count(v).alias("n_distinct"))
    return out.select("column_name", *[F.col(c).cast("bigint").alias(c) for c in
                                       ["n_rows", "n_null", "n_blank", "n_padded", "n_bad_date", "n_distinct"]])


def date_format_profile(t: DataFrame, column: str = "start_date") -> DataFrame:
    """Studies per way of writing the date: full, month, year, missing, other."""
    return t.groupBy(date_class(column).alias("date_class")).agg(F.count(F.lit(1)).alias("n"))
