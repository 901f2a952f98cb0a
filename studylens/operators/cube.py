"""Counts for every choice of month, status, study type and country, so that dashboards need not read the study table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.countries import country_tokens
from ..functions.dates import month_start, parse_full_date
from ..functions.labels import status_label, type_label
from .marts import full_date_sql
from .upsert import STUDY_TABLE_SQL

LABELS = ["month", "overall_status", "study_type"]


def explorer_cube(t: DataFrame) -> DataFrame:
    """Dated studies for every combination of values: month, overall_status, study_type, country and n.

    NULL stands for all values of a column.  A study counts once under each of its
    countries and once under all.  Equal combinations are added up before the totals are
    made from them, so the work after the first shuffle depends on the number of
    combinations and not on that of studies.
    """
    started = parse_full_date("start_date")
    # Each study is listed under its countries and once under NULL, so no total adds up several countries.
    places = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(country_tokens("location_country")))
    rows = t.where(started.isNotNull()).select(
        month_start(started).alias("month"), status_label("overall_status").alias("overall_status"),
        type_label("study_type").alias("study_type"), F.explode(places).alias("country"))
    counted = rows.groupBy(*LABELS, "country").agg(F.count(F.lit(1)).alias("n"))
    chosen = [[*some, "country"] for size in range(len(LABELS) + 1) for some in combinations(LABELS, size)]
    return counted.groupingSets([[F.col(c) for c in one] for one in chosen], *LABELS, "country").agg(F.sum("n").alias("n"))


# DuckDB SQL for the cube: distinct studies in all groupings, with and without the country.
EXPLORER_CUBE_SQL = f"""
WITH t AS ({STUDY_TABLE_SQL.format(where='')}),
d AS (SELECT nct_id, CAST(date_trunc('month', {full_date_sql('start_date')}) AS DATE) AS month,
             lower(coalesce(overall_status, 'unknown')) AS overall_status, coalesce(study_type, 'Unknown') AS study_type,
             regexp_split_to_array(coalesce(location_country, ''), '\\s*[|,]\\s*|;\\s*') AS pieces
      FROM t WHERE {full_date_sql('start_date')} IS NOT NULL),
c AS (SELECT nct_id, month, overall_status, study_type, trim(unnest(pieces), ' ') AS country FROM d)
SELECT month, overall_status, study_type, NULL AS country, count(*) AS n
FROM d GROUP BY CUBE (month, overall_status, study_type) HAVING count(*) > 0
UNION ALL
SELECT month, overall_status, study_type, country, count(DISTINCT nct_id) AS n
FROM c WHERE country <> '' GROUP BY country, CUBE (month, overall_status, study_type)
"""
