"""Declared schemas of the landed tables and of the study table.

Schemas are always declared, never inferred: a scan of a few hundred files per
day must not pay for inference, and a drifting file must fail loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "nct_id"

# The seven attributes that an upsert replaces, in table order after the key.
ATTRIBUTES = ["condition", "brief_title", "overall_status", "study_type",
              "start_date", "location_country", "last_update_post_date"]

# The eight text columns of a flat study row, in table order.
STUDY_COLUMNS = [KEY] + ATTRIBUTES

LOADED_AT = "_loaded_at"

STUDY_TABLE = T.StructType(
    [T.StructField(c, T.StringType()) for c in STUDY_COLUMNS]
    + [T.StructField(LOADED_AT, T.TimestampType())])

STUDY_LOADS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
] + [T.StructField(c, T.StringType()) for c in STUDY_COLUMNS])

STUDY_PAGES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("next_page_token", T.StringType()),
    T.StructField("body", T.StringType()),
])

INGEST_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("run_kind", T.StringType()),
    T.StructField("run_trigger", T.StringType()),
    T.StructField("query_term", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("max_pages", T.StringType()),
])

SAVED_FILTERS = T.StructType([
    T.StructField("filter_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("start_month", T.DateType()),
    T.StructField("end_month", T.DateType()),
    T.StructField("statuses", T.ArrayType(T.StringType())),
    T.StructField("study_types", T.ArrayType(T.StringType())),
    T.StructField("countries", T.ArrayType(T.StringType())),
    T.StructField("search", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TABLES = {
    "study_loads": STUDY_LOADS,
    "study_pages": STUDY_PAGES,
    "ingest_runs": INGEST_RUNS,
    "saved_filters": SAVED_FILTERS,
}
