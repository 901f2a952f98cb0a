"""Readers for the landed Parquet tables, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet folder, or an empty table if nothing was written there yet; other read errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def study_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_loads")


def study_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_pages")


def ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_runs")


def saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_filters")


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Expose the landed tables as temporary views under their own names."""
    for name in TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run a parameterised SQL query over registered tables.

    Values are bound as named parameters (``:name`` in the text), never pasted
    into the SQL, so selections and search terms cannot change the query.
    """
    return spark.sql(sql, args=params or None)
