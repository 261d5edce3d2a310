"""Catalog entries that let analysts query the warehouse by name.

Tables are registered as external, so dropping one or changing its location never affects its files.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def validate_name(name: str) -> str:
    """Return `name` if it is safe as both a SQL identifier and a directory name, else raise."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be a lower-case letter followed by letters, digits or _"
        )
    return name


def create_namespace(spark: SparkSession, namespace: str, path: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(path)}"
    )


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Return the sorted names of the tables and permanent views in a namespace."""
    entries = spark.sql(f"SHOW TABLES IN {namespace}").collect()
    return sorted(entry.tableName for entry in entries if not entry.isTemporary)


def clear_namespaces(spark: SparkSession, namespaces: Iterable[str]) -> None:
    """Drop all views and tables in the given namespaces.

    Raises before dropping anything if a table is managed, since dropping it would delete its files.
    """
    views, tables = [], []
    for namespace in namespaces:
        entries = spark.sql(f"SHOW VIEWS IN {namespace}").collect()
        view_names = {entry.viewName for entry in entries if not entry.isTemporary}
        for name in list_tables(spark, namespace):
            (views if name in view_names else tables).append(f"{namespace}.{name}")
    managed_tables = [
        name for name in tables if spark.catalog.getTable(name).tableType == "MANAGED"
    ]
    if managed_tables:
        raise ValueError(f"drop or move the managed tables {managed_tables} first")
    for name in views:
        spark.sql(f"DROP VIEW {name}")
    for name in tables:
        spark.sql(f"DROP TABLE {name}")


def register_external_table(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    """Register `name` as an external Parquet table at `path`. Dependent views see the new data."""
    if _is_view(spark, name):
        spark.sql(f"DROP VIEW {name}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(path)}")
    else:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_sql_string(path)}"
        )


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a permanent view, which re-evaluates `query` on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def replace_with_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view, first dropping any external table with the same name."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {name}")
    create_or_replace_view(spark, name, query)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of `df` and return a DataFrame that reads it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _is_view(spark: SparkSession, name: str) -> bool:
    return (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "VIEW"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
