"""The study table with types: codes spelled one way, dates of any precision, and lists in place of joined texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.conditions import condition_terms
from ..functions.dates import date_precision, parse_partial_date
from ..functions.labels import code_label
from ..schemas import KEY
from .countries import canonical_countries, country_mapping


def clean_study_table(t: DataFrame) -> DataFrame:
    """One typed row per study.

    Statuses and types are upper-case codes.  A date may be a day, a month or a year, which
    ``start_precision`` tells of the start.  ``conditions`` and ``countries`` are sorted
    lists without repeats, empty where nothing is known; countries have the names that
    :func:`~studylens.operators.countries.country_mapping` gives them.
    """
    places = canonical_countries(t, country_mapping(t)).groupBy(KEY).agg(F.sort_array(F.collect_list("country")).alias("countries"))
    none = F.array().cast("array<string>")
    return t.join(places, KEY, "left").select(
        KEY, "brief_title", code_label("overall_status").alias("overall_status"), code_label("study_type").alias("study_type"),
        parse_partial_date("start_date").alias("start_date"), date_precision("start_date").alias("start_precision"),
        parse_partial_date("last_update_post_date").alias("last_update_date"),
        F.coalesce(F.sort_array(F.array_distinct(condition_terms("condition"))), none).alias("conditions"),
        F.coalesce("countries", none).alias("countries"))
