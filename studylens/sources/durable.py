"""Tables that outlive the session: every version in its own folders, and a log that names the last good one.

A job writes all its tables to new folders and then adds one row to the log.  That row
switches readers of every session to all new tables together.  A job that fails before
leaves the log, and with it what others read, as it was.  One job at a time may write
below a root.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read_if_there
from .warehouse import snapshot_path

LOG = "version bigint, committed_at timestamp, tables map<string, struct<paths: array<string>, schema: string>>"


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/versions"


def _last(spark: SparkSession, root: str) -> tuple[int, dict]:
    row = read_if_there(spark, _log(root), LOG).orderBy(F.desc("version")).first()
    return (row["version"], row["tables"]) if row else (0, {})


def version(spark: SparkSession, root: str) -> int:
    """The number of the last good version; 0 before the first."""
    return _last(spark, root)[0]


def table_names(spark: SparkSession, root: str) -> list[str]:
    return sorted(_last(spark, root)[1])


def write(df: DataFrame, root: str, name: str) -> tuple[str, str]:
    """Write a table to a new folder, which nobody reads until it is committed."""
    path = snapshot_path(root, name)
    df.write.parquet(path)
    return path.removeprefix(f"{root.rstrip('/')}/"), df.schema.json()


def read_written(spark: SparkSession, root: str, written: tuple[str, str]) -> DataFrame:
    return _read(spark, root, [written[0]], written[1])


def _read(spark: SparkSession, root: str, paths: list[str], schema: str) -> DataFrame:
    layout = T.StructType.fromJson(json.loads(schema))
    return spark.read.schema(layout).parquet(*[f"{root.rstrip('/')}/{p}" for p in paths])


def commit(spark: SparkSession, root: str, replaced: dict[str, tuple[str, str]] | None = None,
           extended: dict[str, tuple[str, str]] | None = None) -> int:
    """Switch readers to tables that :func:`write` has written; returns the new version.

    A table in ``replaced`` takes the place of the old one, and the rows of one in
    ``extended`` are added to it.  All other tables stay.
    """
    number, tables = _last(spark, root)
    named = {name: (list(t["paths"]), t["schema"]) for name, t in tables.items()}
    for name, (path, schema) in (replaced or {}).items():
        named[name] = ([path], schema)
    for name, (path, schema) in (extended or {}).items():
        named[name] = (named.get(name, ([], ""))[0] + [path], schema)
    row = spark.createDataFrame([(number + 1, None, named)], LOG).withColumn("committed_at", F.current_timestamp())
    # One row is one file, which appears as a whole.
    row.coalesce(1).write.mode("append").parquet(_log(root))
    return number + 1


def parts(spark: SparkSession, root: str, name: str) -> int:
    """In how many writes the rows of a table came."""
    return len(_last(spark, root)[1].get(name, {"paths": []})["paths"])


def read(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """A table as of the last good version.  With ``schema``, a table that was never written is empty."""
    tables = _last(spark, root)[1]
    if name not in tables:
        if schema is None:
            raise LookupError(f"no table {name} below {root}")
        return spark.createDataFrame([], schema)
    return _read(spark, root, tables[name]["paths"], tables[name]["schema"])


def open_tables(spark: SparkSession, root: str) -> list[str]:
    """Give every table of the last good version its name in this session."""
    names = table_names(spark, root)
    for name in names:
        read(spark, root, name).createOrReplaceTempView(name)
    return names
