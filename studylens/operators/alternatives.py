"""Recruiting studies that participants of a stopped study could turn to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.conditions import condition_terms
from ..functions.countries import country_names
from ..functions.dates import parse_full_date
from ..functions.text import strip_unicode
from ..schemas import KEY
from .joins import join_small, written_once

STOPPED = ("terminated", "withdrawn", "suspended")
RECRUITING = "recruiting"
# Recruiting studies compared with a stopped one in one row, and stopped studies that share a copy of them.
BLOCK = 500
# Sorts studies without a full start date behind all others.
NO_DATE = 2**31 - 1


def _profiles(t: DataFrame) -> DataFrame:
    """Studies with a condition term and a country: status, age (smaller is newer), terms and countries.

    Countries are told apart by their lower-case names, as canonical names are.
    """
    countries = F.array_remove(F.array_distinct(F.transform(country_names("location_country"), F.lower)), "none")
    return t.select(
        KEY, F.lower(strip_unicode("overall_status")).alias("status"),
        F.coalesce(-F.unix_date(parse_full_date("start_date")), F.lit(NO_DATE)).alias("age"),
        F.array_sort(F.array_distinct(condition_terms("condition"))).alias("terms"),
        F.array_sort(countries).alias("countries")).where("size(terms) > 0 and size(countries) > 0")


def _numbered(studies: DataFrame, part: str, size: int) -> tuple[DataFrame, DataFrame]:
    """The studies once for each of their terms, dealt to parts of about ``size`` studies, and each term's parts."""
    rows = studies.withColumn("term", F.explode("terms"))
    parts = written_once(rows.groupBy("term").agg(F.ceil(F.count("*") / size).alias(f"{part}s")))
    return join_small(rows, parts, "term", rows=parts.count()).withColumn(part, F.pmod(F.xxhash64(KEY), f"{part}s")).drop(f"{part}s"), parts


def _nearest(block: Column, most: int) -> Column:
    """The ``most`` nearest studies of a block.  A pair that shares several terms counts at the first one only."""
    compared = F.transform(block, lambda c: F.struct(
        F.array_intersect("terms", c["terms"]).alias("terms"),
        F.size(F.array_intersect("countries", c["countries"])).alias("countries"), c["age"].alias("age"), c[KEY].alias("id")))
    shared = F.filter(compared, lambda c: (c["countries"] > 0) & (c["terms"][0] == F.col("term")))
    return F.slice(F.array_sort(F.transform(shared, lambda c: F.struct(
        (-F.size(c["terms"])).alias("terms"), (-c["countries"]).alias("countries"), c["age"], c["id"]))), 1, most)


def alternative_studies(t: DataFrame, most: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``most`` nearest recruiting studies for every stopped study that has any.

    An alternative shares a condition term and a country.  Those with more shared terms
    come first, then more shared countries, then the newest start, then the smallest key.

    Stopped studies meet blocks of recruiting ones that name the same term, and each
    meeting leaves at most ``most`` rows, so no table of pairs arises.  A common term has
    many small blocks, spread over all tasks.  Of recruiting studies with the same terms
    and countries only the newest ``most`` can be among the nearest of any study.
    """
    studies = written_once(_profiles(t).where(F.col("status").isin(RECRUITING, *STOPPED)))
    alike = Window.partitionBy("terms", "countries").orderBy("age", KEY)
    recruiting = studies.where(F.col("status") == RECRUITING).withColumn("_place", F.row_number().over(alike))
    offers, blocks = _numbered(recruiting.where(F.col("_place") <= most).drop("_place", "status"), "block", block)
    asking, slices = _numbered(studies.where(F.col("status") != RECRUITING).select(KEY, "terms", "countries"), "slice", block)

    packed = offers.groupBy("term", "block").agg(F.collect_list(F.struct(KEY, "age", "terms", "countries")).alias("studies"))
    packed = packed.join(slices, "term").withColumn("slice", F.explode(F.expr("sequence(0, slices - 1)")))
    asking = join_small(asking, blocks, "term", rows=blocks.count()).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    found = asking.join(packed, ["term", "block", "slice"]).select(KEY, F.explode(_nearest(F.col("studies"), most)).alias("a"))

    order = Window.partitionBy(KEY).orderBy("a")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most).select(
        KEY, "position", F.col("a.id").alias("alternative_id"), (-F.col("a.terms")).alias("shared_terms"),
        (-F.col("a.countries")).alias("shared_countries"))
