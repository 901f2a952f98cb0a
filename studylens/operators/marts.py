"""Staging model and the four marts over the study table T."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.countries import country_tokens, is_placeholder
from ..functions.dates import month_start, parse_full_date
from ..functions.labels import condition_text, status_label
from ..schemas import KEY
from .upsert import STUDY_TABLE_SQL

CANCER_KEYWORD = "cancer"


def staging_model(t: DataFrame) -> DataFrame:
    """Typed view of T: condition lower-cased ('' for NULL), both dates parsed when full ISO."""
    return t.select(
        KEY,
        condition_text("condition").alias("condition"),
        "brief_title", "overall_status", "study_type",
        parse_full_date("start_date").alias("start_date"),
        "location_country",
        parse_full_date("last_update_post_date").alias("last_update_post_date"))


def contains_keyword(c, keyword: str):
    """Case-insensitive substring test of an already lower-cased text."""
    return F.col(c).contains(keyword.lower()) if isinstance(c, str) else c.contains(keyword.lower())


def mart_monthly_keyword(staged: DataFrame, keyword: str = CANCER_KEYWORD) -> DataFrame:
    """Dated studies whose condition mentions ``keyword``, counted per start month."""
    return (staged.where(F.col("start_date").isNotNull() & contains_keyword("condition", keyword))
            .groupBy(month_start("start_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("trials_started")))


def status_counts(t: DataFrame) -> DataFrame:
    """Studies per status label (NULL as 'unknown', lower-cased)."""
    return (t.groupBy(status_label("overall_status").alias("overall_status"))
            .agg(F.count(F.lit(1)).cast("int").alias("n")))


def mart_status_distribution(t: DataFrame) -> DataFrame:
    """Studies per status label over all of T, dated or not."""
    return status_counts(t)


def month_status_counts(t: DataFrame) -> DataFrame:
    """Dated studies per (start month, status label); T rows with text dates."""
    d = parse_full_date("start_date")
    return (t.where(d.isNotNull())
            .groupBy(month_start(d).alias("month"), status_label("overall_status").alias("overall_status"))
            .agg(F.count(F.lit(1)).cast("int").alias("trials_started")))


def mart_starts_by_status_month(t: DataFrame) -> DataFrame:
    return month_status_counts(t)


def explode_countries(t: DataFrame) -> DataFrame:
    """One row per country token of each study: nct_id, country."""
    return t.select(KEY, F.explode(country_tokens("location_country")).alias("country"))


def token_counts(t: DataFrame, drop_placeholder: bool) -> DataFrame:
    """Tokens per distinct value; a study naming a country twice counts twice.

    The count aggregates map-side first, so a country named by a third of all
    studies costs one partial row per task before the shuffle.
    """
    tokens = explode_countries(t)
    if drop_placeholder:
        tokens = tokens.where(~is_placeholder("country"))
    return tokens.groupBy("country").agg(F.count(F.lit(1)).cast("int").alias("n"))


def mart_countries(t: DataFrame) -> DataFrame:
    """Token counts over all studies without 'none' (any case), no row limit."""
    return token_counts(t, drop_placeholder=True)


# --- DuckDB SQL for the same models, used as independent checks -----------------

_FULL_DATE_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                  "THEN TRY_CAST({c} AS DATE) END")


def full_date_sql(c: str) -> str:
    return _FULL_DATE_SQL.format(c=c)


STAGING_MODEL_SQL = f"""
WITH t AS ({STUDY_TABLE_SQL.format(where='')})
SELECT nct_id, lower(coalesce(condition, '')) AS condition, brief_title, overall_status, study_type,
       {full_date_sql('start_date')} AS start_date, location_country,
       {full_date_sql('last_update_post_date')} AS last_update_post_date
FROM t
"""

MART_MONTHLY_KEYWORD_SQL = f"""
WITH s AS ({STAGING_MODEL_SQL})
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS trials_started
FROM s WHERE start_date IS NOT NULL AND contains(condition, 'cancer')
GROUP BY 1
"""

MART_STATUS_DISTRIBUTION_SQL = f"""
WITH t AS ({STUDY_TABLE_SQL.format(where='')})
SELECT lower(coalesce(overall_status, 'unknown')) AS overall_status, CAST(count(*) AS INTEGER) AS n
FROM t GROUP BY 1
"""

MART_STARTS_BY_STATUS_MONTH_SQL = f"""
WITH t AS ({STUDY_TABLE_SQL.format(where='')}),
d AS (SELECT {full_date_sql('start_date')} AS d, overall_status FROM t)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, lower(coalesce(overall_status, 'unknown')) AS overall_status,
       CAST(count(*) AS INTEGER) AS trials_started
FROM d WHERE d IS NOT NULL GROUP BY 1, 2
"""

COUNTRY_TOKENS_SQL = f"""
WITH t AS ({STUDY_TABLE_SQL.format(where='')}),
pieces AS (
  SELECT nct_id, overall_status, start_date,
         unnest(regexp_split_to_array(coalesce(location_country, ''), '\\s*[|,]\\s*|;\\s*')) AS piece
  FROM t)
SELECT nct_id, overall_status, start_date, trim(piece, ' ') AS country FROM pieces WHERE trim(piece, ' ') <> ''
"""

EXPLODE_COUNTRIES_SQL = f"SELECT nct_id, country FROM ({COUNTRY_TOKENS_SQL})"

MART_COUNTRIES_SQL = f"""
SELECT country, CAST(count(*) AS INTEGER) AS n FROM ({COUNTRY_TOKENS_SQL})
WHERE lower(country) <> 'none' GROUP BY country
"""
