"""Corpus table reading and schema-agnostic helpers for adding columns and filtering rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from smeltery.functions.logic import all_of
from smeltery.llm.bloom import BloomFilter
from smeltery.operators.skew import find_hot_keys, will_be_broadcast
from smeltery.storage.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `<table>.parquet` file or directory in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct goes through `explode` so that filter pushdown cannot evaluate it a second time.
    """
    name = unique_column_name(df, "_fields")
    with_struct = df.withColumn(name, explode(array(struct)))
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def with_summary(df: DataFrame, key: Column, summary: DataFrame) -> DataFrame:
    """Left join the non-key columns of `summary`, which has one row per `key`.

    Unless the summary is small enough to broadcast, rows with a hot key (including null) are salted
    by input partition id, and that key's summary row is replicated for each salt. Existing columns
    with the same names are replaced.
    """
    temp_cols = [
        unique_column_name(df, name)
        for name in ("_own", "_other", "_piece", "_copy", "_found")
    ]
    left_key, right_key, left_salt, right_salt, payload = temp_cols
    lookup = materialize(summary, "summary").select(
        "key", F.struct(*summary.drop("key").columns)
    )
    keyed = df.withColumn(left_key, key)
    lookup = lookup.toDF(right_key, payload)
    condition = col(left_key) == col(right_key)
    if not will_be_broadcast(lookup) and (hot_keys := find_hot_keys(keyed, [left_key])):
        keyed = keyed.withColumn(
            left_salt, spark_partition_id() % expr(hot_keys.pieces_sql(left_key))
        )
        salts = sequence(lit(0), expr(hot_keys.pieces_sql(right_key)) - 1)
        lookup = lookup.withColumn(right_salt, explode(salts))
        condition &= col(left_salt) == col(right_salt)
    return with_struct_fields(keyed.join(lookup, condition, "left"), col(payload)).drop(
        *temp_cols
    )


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return a composite key of id and text hash, which distinguishes documents sharing an id."""
    return {"doc_id": col(id_column), "text_hash": xxhash64(text_column)}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def split_by_keys(
    df: DataFrame, keys: Mapping[str, Column], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into matched and unmatched rows by a null-safe join with `keys_df` on `keys`.

    Only the rows that pass `prefilter_by_keys` are joined, so most texts are never shuffled.
    """
    candidates, unmatched = prefilter_by_keys(df, keys, keys_df)
    aliases = {key: unique_column_name(df, f"_listed_{key}") for key in keys}
    lookup = keys_df.select(*(col(key).alias(name) for key, name in aliases.items()))
    condition = all_of(keys[key].eqNullSafe(col(name)) for key, name in aliases.items())
    return candidates.join(lookup, condition, "left_semi"), unmatched.union(
        candidates.join(lookup, condition, "anti")
    )


def prefilter_by_keys(
    df: DataFrame, keys: Mapping[str, Column], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches by a Bloom filter of `keys_df`."""
    return BloomFilter.of(keys_df, xxhash64(*keys)).split(df, xxhash64(*keys.values()))
