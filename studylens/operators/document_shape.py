"""Which fields the landed study documents have, with which JSON types and in which runs."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ..functions import documents as doc
from ..sources import pages as pg

TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def value_types(document) -> Counter:
    """How often each (path, JSON type) occurs in a document; its own path is ''."""
    found, waiting = Counter(), [("", document)]
    while waiting:
        path, value = waiting.pop()
        found[path, TYPES[type(value)]] += 1
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}" if path else name, item) for name, item in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", item) for item in value]
    return found


def document_shape_profile(pages: DataFrame) -> DataFrame:
    """One row for each path and JSON type: n_values, n_documents, first_run_id and last_run_id.

    The depth of a document is open, which column functions can't follow, so each page is
    walked in Python and leaves only its counts.  Copies of a page are told by those counts'
    keys, so no page body is shuffled.  An RDD hands pages to Python in batches of a few
    megabytes, where Arrow's batches have a number of rows, however large these are.
    """
    def count(landed: Iterator[Row]) -> Iterator[tuple]:
        for run, page, studies in landed:
            values, documents = Counter(), Counter()
            for study in json.loads(studies):
                found = value_types(study)
                values.update(found)
                documents.update(found.keys())
            for key, n in values.items():
                yield run, page, *key, n, documents[key]

    # A page's list of studies, written as JSON again.
    listed = F.when(doc.page_studies("page").isNotNull(), F.to_json(doc.at("page", "$.studies")))
    texts = pg.parsed_pages(pages).select("run_id", "page_no", listed.alias("studies")).where("studies is not null")
    with pg.few_pages_at_once(pages.sparkSession):
        counts = texts.rdd.mapPartitions(count)
    found = pages.sparkSession.createDataFrame(
        counts, "run_id long, page_no long, path string, json_type string, n_values long, n_documents long")
    return found.dropDuplicates(["run_id", "page_no", "path", "json_type"]).groupBy("path", "json_type").agg(
        F.sum("n_values").alias("n_values"), F.sum("n_documents").alias("n_documents"),
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"))
