"""Field extraction from study documents held as ``VARIANT``.

Registry JSON is loosely typed: a date may be a number, a condition list may hold
numbers and nulls, ``locations`` may be a string.  Parsing each page body to
``VARIANT`` and testing the JSON type of every leaf keeps these cases apart
without a Python UDF; all functions return Spark ``Column`` expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .text import col_of, strip_unicode

# Paths read from each study document, all under protocolSection.
NCT_ID = "$.protocolSection.identificationModule.nctId"
BRIEF_TITLE = "$.protocolSection.identificationModule.briefTitle"
OVERALL_STATUS = "$.protocolSection.statusModule.overallStatus"
STUDY_TYPE = "$.protocolSection.designModule.studyType"
START_DATE = "$.protocolSection.statusModule.startDateStruct.date"
LAST_UPDATE = "$.protocolSection.statusModule.lastUpdateSubmitDate"
CONDITIONS = "$.protocolSection.conditionsModule.conditions"
LOCATIONS = "$.protocolSection.contactsLocationsModule.locations"

# Declared layout of a landed page: the only fields read, with their types.  The
# study documents stay VARIANT so that one odd study cannot null a whole page.
PAGE_FIELDS = {"studies": "array<variant>", "nextPageToken": "string", "totalCount": "bigint"}

MAX_CONDITION_CHARS = 1000

# A VARIANT can't hold much more than this many bytes of JSON.
LARGEST_BODY = 120_000_000


def parse_body(body: Column | str) -> Column:
    """Page text to VARIANT; NULL when the text is not one valid JSON value.

    The parser stops after the first value, so the text is read as the only item of
    a list, where anything behind it is an error.  A body too large to be judged
    fails the job instead of counting as invalid.
    """
    text = col_of(body)
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    too_large = F.raise_error(F.lit("a page body is too large to parse; land smaller pages")).cast("variant")
    return (F.when(F.size(items) == 1, F.get(items, F.lit(0)))
            .when(items.isNull() & (F.octet_length(text) > LARGEST_BODY), too_large))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Take the last value of a repeated key, as JSON readers commonly do, instead of refusing the page."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def page_studies(page: Column | str) -> Column:
    """The ``studies`` array of a parsed page; NULL when missing, null or not an array."""
    return F.try_variant_get(col_of(page), "$.studies", PAGE_FIELDS["studies"])


def json_type(v: Column | str) -> Column:
    """JSON type name of a VARIANT: string, number, boolean, object, array, null; NULL if absent."""
    s = F.schema_of_variant(col_of(v))
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s == F.lit("STRING"), F.lit("string"))
            .when(s == F.lit("VOID"), F.lit("null"))
            .when(s == F.lit("BOOLEAN"), F.lit("boolean"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def at(doc: Column | str, path: str) -> Column:
    """The VARIANT at a path; NULL when any step is missing or not an object."""
    return F.try_variant_get(col_of(doc), path, "variant")


def string_only(v: Column | str) -> Column:
    """Text of a VARIANT that is a JSON string; NULL for every other JSON type."""
    v = col_of(v)
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), v.cast("string"))


def as_text(v: Column | str) -> Column:
    """A JSON string as itself, JSON null as NULL, anything else as its JSON text."""
    v = col_of(v)
    t = F.schema_of_variant(v)
    return (F.when(t == F.lit("STRING"), v.cast("string"))
            .when(t == F.lit("VOID"), F.lit(None).cast("string"))
            .otherwise(F.to_json(v)))


def conditions_text(doc: Column | str, path: str = CONDITIONS) -> Column:
    """Conditions joined with '; ' before the length cut.

    An array keeps its items in order, drops null and '' items, keeps repeats and
    padding, and writes non-string items as JSON text; any other non-null value
    gives its text.
    """
    v = at(doc, path)
    items = F.try_variant_get(v, "$", "array<variant>")
    joined = F.array_join(F.filter(F.transform(items, as_text),
                                   lambda x: x.isNotNull() & (x != F.lit(""))), "; ")
    return F.when(items.isNotNull(), joined).otherwise(as_text(v))


def cut_conditions(text: Column | str, limit: int = MAX_CONDITION_CHARS) -> Column:
    """First ``limit`` characters (code points); may split a word."""
    return F.substring(col_of(text), 1, limit)


def country_set(doc: Column | str, path: str = LOCATIONS) -> Column:
    """Sorted distinct stripped string countries of object items of ``locations``.

    NULL when ``locations`` is not an array.
    """
    items = F.try_variant_get(at(doc, path), "$", "array<variant>")
    # '$.country' finds nothing in an item that is not an object, so the path
    # lookup itself skips numbers, strings and nested arrays.
    names = F.transform(items, lambda x: strip_unicode(string_only(at(x, "$.country"))))
    kept = F.filter(names, lambda n: n.isNotNull() & (n != F.lit("")))
    return F.sort_array(F.array_distinct(kept))
