"""Tables written below the shared folder: snapshots, published models, created tables.

Parquet tables have no transactions, and overwriting the path being read deletes
the input first.  So every snapshot goes to a new folder, and readers are
switched to it (a view is repointed) only after the write has committed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STAGING_NAMESPACE = "studylens_staging"
MARTS_NAMESPACE = "studylens_marts"


def _stamp() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def snapshot_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/snapshot-{_stamp()}-{uuid.uuid4().hex[:8]}"


def publish_snapshot(df: DataFrame, root: str, name: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` to a new snapshot folder, then point the view ``name`` at it.

    The previous snapshot stays readable until the write commits, so a failed
    run leaves readers on the last good state.  Returns the committed snapshot.
    """
    path = snapshot_path(root, name)
    out = df if partitions is None else df.repartition(partitions)
    out.write.mode("errorifexists").parquet(path)
    spark = df.sparkSession
    snap = spark.read.schema(df.schema).parquet(path)
    snap.createOrReplaceTempView(name)
    return snap


def ensure_namespace(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def publish_table(df: DataFrame, namespace: str, name: str, root: str) -> DataFrame:
    """Rebuild a named model (``namespace.name``) whole and return it as read back.

    The rows go to a new folder, and the name is pointed there in one step, so
    readers find the old rows or the new ones at any time.
    """
    path = snapshot_path(root, name)
    df.write.parquet(path)
    spark = df.sparkSession
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT * FROM parquet.`{path}`")
    return spark.table(f"{namespace}.{name}")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Create a Parquet table when absent; an existing table keeps its rows and layout."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def ensure_clone(spark: SparkSession, name: str, like: str, location: str) -> None:
    """Create an empty table with the layout of ``like`` when absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{location}' "
              f"AS SELECT * FROM {like} WHERE false")


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """(ordinal, column_name, data_type) of a table, from its catalog entry."""
    cols = spark.catalog.listColumns(name)
    return spark.createDataFrame(
        [(i + 1, c.name, c.dataType) for i, c in enumerate(cols)],
        "ordinal int, column_name string, data_type string")
