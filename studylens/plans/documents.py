"""Reports over the newest document of each study, straight from the landed pages.

Each page is parsed once, and only the fields that a report needs leave its body.  Runs are
judged as in the daily ingest, and each study keeps the document of the run applied last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import documents as doc
from ..functions.text import blank_to_null, strip_unicode
from ..operators import upsert
from ..operators.joins import join_small, written_once
from ..schemas import KEY
from ..sources import pages as pg
from . import ingest

SITE_FIELDS = ["facility", "city", "country", "status"]


def clean_string(v: Column) -> Column:
    """A JSON string without surrounding whitespace; NULL if it is blank or of another type."""
    return blank_to_null(strip_unicode(doc.string_only(v)))


def newest_documents(pages: DataFrame, runs: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """nct_id, run_id and ``fields`` of each study's document in the accepted run that was applied last.

    ``fields`` are made from the column ``study``, the parsed document.
    """
    docs = pg.parsed_pages(pg.apply_page_cap(pages, runs)).select(
        "run_id", "page_no", "valid", F.posexplode_outer(doc.page_studies("page")).alias("position", "study"))
    key = blank_to_null(doc.string_only(doc.at("study", doc.NCT_ID)))
    landed = written_once(docs.select("run_id", "page_no", "valid", "position", key.alias(KEY),
                                      *[c.alias(name) for name, c in fields.items()]))
    studies, verdicts = ingest.run_batches(pages, runs, landed)
    accepted = join_small(studies, verdicts.where("accepted").select("run_id", "run_landed_at"), "run_id")
    return upsert.latest_per_key(accepted, [F.col("run_landed_at"), F.col("run_id")]).select(KEY, "run_id", *fields)


def site_directory(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """One row for each site of each study: nct_id, position, facility, city, country, status and run_id.

    Sites are the objects in the list of locations, and ``position`` is their place in it,
    from 0.  A study whose newest document has no such list has no sites.
    """
    def site(item: Column) -> Column:
        texts = [clean_string(doc.at(item, f"$.{name}")).alias(name) for name in SITE_FIELDS]
        return F.when(doc.json_type(item) == "object", F.struct(*texts))

    sites = F.transform(F.try_variant_get(doc.at("study", doc.LOCATIONS), "$", "array<variant>"), site)
    newest = newest_documents(pages, runs, {"sites": sites})
    return newest.select(KEY, "run_id", F.posexplode("sites").alias("position", "site")).where("site is not null").select(
        KEY, "position", "site.*", "run_id")


def sponsor_portfolio(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Studies of each lead sponsor by phase: all, recruiting, completed, completed without results, and participants.

    A study counts in full under each of its phases.  NULL stands for a missing sponsor or phase.
    """
    section = "$.protocolSection"
    names = F.transform(F.try_variant_get(doc.at("study", f"{section}.designModule.phases"), "$", "array<variant>"), doc.string_only)
    # A number that is written with a fraction or an exponent isn't a count.
    planned = doc.at("study", f"{section}.designModule.enrollmentInfo.count")
    count = F.when(F.schema_of_variant(planned) == "BIGINT", planned.cast("string").try_cast("bigint"))
    newest = newest_documents(pages, runs, {
        "sponsor": clean_string(doc.at("study", f"{section}.sponsorCollaboratorsModule.leadSponsor.name")),
        "phases": F.array_distinct(F.filter(names, lambda name: name.isNotNull())),
        "status": F.lower(doc.string_only(doc.at("study", doc.OVERALL_STATUS))),
        "results": F.coalesce(doc.json_type(doc.at("study", "$.hasResults")) == "boolean", F.lit(False))
        & F.coalesce(F.try_variant_get("study", "$.hasResults", "boolean"), F.lit(False)),
        "planned": F.when(count >= 0, count)})
    completed = F.coalesce(F.col("status") == "completed", F.lit(False))
    return newest.select("*", F.explode_outer("phases").alias("phase")).groupBy("sponsor", "phase").agg(
        F.count(F.lit(1)).alias("n_studies"), F.count_if(F.col("status") == "recruiting").alias("n_recruiting"),
        F.count_if(completed).alias("n_completed"), F.count_if(completed & ~F.col("results")).alias("n_without_results"),
        F.coalesce(F.sum("planned"), F.lit(0)).cast("bigint").alias("planned_participants"))
