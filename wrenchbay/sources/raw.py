"""Scans of the raw shop exports, always with the declared raw schema.

Nothing is inferred: each table is read with the schema recorded in
`wrenchbay.schema`, so a changed export fails loudly instead of silently
changing types.  Column pruning and filter pushdown reach the Parquet scan
because every later step is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wrenchbay.schema import CHANGE_LOG_SCHEMA, TABLES
from wrenchbay.session import keep_tasks_small


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw shop table (`customers`, `bills`, ...) from the export folder."""
    keep_tasks_small(spark)
    spec = TABLES[name]
    return spark.read.schema(spec.raw_schema).parquet(table_path(root, name))


def read_raw_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    return {n: read_raw(spark, root, n) for n in (names or TABLES)}


def read_change_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(table_path(root, "change_log"))
