"""Helpers for building small tables and comparing results."""

import os
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery import plain_sql, schemas
from smeltery.session import create_literal_df


def sample_dir(name: str) -> str:
    """Return the path of a generated sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from rows and a DDL string or StructType."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_literal_df(spark, rows, struct_type)


def extract(spark: SparkSession, table: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the declared schema of an extract or feed."""
    return create_df(spark, schemas.EXTRACTS[table], rows)


def append_parquet(data_dir: Path, table: str, rows: Sequence[tuple]) -> None:
    """Add a Parquet file to a table's directory, as a source system would."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(schemas.EXTRACTS[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{file_index:05d}.parquet"
    )


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, rounding floats to 11 significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [column.to_pylist() for column in table.columns]
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*columns, strict=True)
    )


def assert_rows_equal(result: DataFrame, expected: Sequence[tuple] | Counter) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual_counts = to_multiset(result)
    expected_counts = Counter(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result's column names, types and rows match the DuckDB query output."""
    expected = run_sql(sql, data_dir)
    columns = [(field.name, field.type) for field in to_arrow_schema(result.schema)]
    assert columns == [(field.name, field.type) for field in expected.schema]
    assert_rows_equal(result, to_multiset(expected))


def assert_matches_named_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result matches the output of the named reference SQL query."""
    assert_matches_sql(result, plain_sql.statement(query_name), data_dir)


def get_final_plan(result: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def get_plan_metrics(result: DataFrame, node_pattern: str, metric: str) -> list[int]:
    """Run the query and return the metric for each plan node matching the pattern."""

    def walk(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for child_nodes in (node.children(), node.subqueries()):
            for i in range(child_nodes.size()):
                yield from walk(child_nodes.apply(i))

    result = result.select("*")
    result.collect()
    nodes = walk(result._jdf.queryExecution().executedPlan())
    matching_nodes = (
        node for node in nodes if re.match(node_pattern, node.simpleString(25))
    )
    return [node.metrics().apply(metric).value() for node in matching_nodes]


def count_shuffled_rows(result: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""
    return sum(get_plan_metrics(result, "Exchange", "shuffleRecordsWritten"))


def scanned_rows(result: DataFrame) -> int:
    """Run the query and return the total number of rows output by file scans."""
    return sum(get_plan_metrics(result, "FileScan", "numOutputRows"))


@contextmanager
def collected(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Record the DataFrames collected inside the block, such as counts computed before a join."""
    df_class, collected_dfs = type(spark.range(0)), []
    original_collect = df_class.collect

    def recording_collect(df: DataFrame) -> list:
        collected_dfs.append(df)
        return original_collect(df)

    with patch.object(df_class, "collect", recording_collect):
        yield collected_dfs


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(previous_values.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
