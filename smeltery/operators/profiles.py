"""Data profiling and rule dry runs. Results are informational, not violations, and not stored."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from smeltery.functions.logic import ColumnOrName
from smeltery.functions.text import has_stray_spaces, str_len
from smeltery.operators.joins import Lookup, inner_join_sources
from smeltery.operators.relational import (
    comparison_key,
    group_count,
    is_text,
    union_with_label,
    sort_rows,
    union_all,
)
from smeltery.schemas import BIGINT, BOOLEAN, INT, TEXT, schema_of
from smeltery.session import create_literal_df

_VALUE_COUNTS_SCHEMA = schema_of(
    column_name=TEXT, rows=BIGINT, is_null=BOOLEAN, padded=BIGINT, length=INT
)


def profile_domain(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct raw_value of a column with its row_count."""
    return group_count(df, [column]).withColumnRenamed(column, "raw_value")


def profile_mapping(
    df: DataFrame, column: str, rule: Callable[[str], Column]
) -> DataFrame:
    """Return each distinct raw_value of a column with the clean_value that `rule` maps it to."""
    domain_df = profile_domain(df, column)
    return domain_df.select(
        "raw_value", rule("raw_value").alias("clean_value"), "row_count"
    )


def preview_rules(
    df: DataFrame, rules: Mapping[str, Column], keep: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Select the `keep` columns and the result of each named rule, evaluated on the raw row."""
    return df.select(*keep, *(rule.alias(name) for name, rule in rules.items()))


def profile_rule_outcomes(
    df: DataFrame, input_cols: Sequence[str], rule: Column
) -> DataFrame:
    """Return each exact combination of a rule's inputs with its result and row_count."""
    input_counts = df.groupBy(*input_cols).count()
    return preview_rules(
        input_counts, {"result": rule, "row_count": col("count")}, keep=input_cols
    )


def compare_layers(
    layers: Mapping[str, DataFrame], columns: Sequence[str], predicate: Column
) -> DataFrame:
    """Union the same filtered columns from each layer, with the layer name in a leading column."""
    filtered_dfs = {
        name: df.where(predicate).select(*columns) for name, df in layers.items()
    }
    return union_with_label("layer", filtered_dfs)


def profile_source_conflicts(
    df: DataFrame, lookup: Lookup, left_col: str, right_col: str
) -> DataFrame:
    """Return the value pairs that two sources hold for the same entity, with their match_count."""
    pairs_df = _join_distinct_values(df, lookup, right_col)
    return pairs_df.groupBy(left_col, right_col).agg(
        F.sum("_copies").alias("match_count")
    )


def profile_survivorship(
    df: DataFrame,
    lookup: Lookup,
    left_col: str,
    right_col: str,
    rule: Column,
    entity: str,
) -> DataFrame:
    """Return two sources' value pairs, sorted, with the rule's `chosen` value and entity_count."""
    pairs_df = _join_distinct_values(df, lookup, right_col)
    entity_counts = pairs_df.groupBy(left_col, right_col).agg(
        count_distinct(entity).alias("entity_count")
    )
    return sort_rows(
        entity_counts.select(left_col, right_col, rule.alias("chosen"), "entity_count"),
        [1, 2],
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus padding and length for text."""
    columns_by_type = defaultdict(list)
    for column, data_type in df.dtypes:
        columns_by_type[data_type].append(column)
    # A zero-count placeholder row keeps each column in the profile when the table is empty.
    placeholder_rows = [
        (column, 0, True, 0 if is_text(df, column) else None, None)
        for column in df.columns
    ]
    value_count_dfs = [
        _value_counts(df, columns) for columns in columns_by_type.values()
    ]
    return (
        union_all(
            [
                *value_count_dfs,
                create_literal_df(
                    df.sparkSession, placeholder_rows, _VALUE_COUNTS_SCHEMA
                ),
            ]
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(col("is_null"), col("rows"))).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
            F.sum("padded").alias("padded_count"),
            F.max("length").alias("max_length"),
        )
    )


def profile_rule_impact(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count, per column, the values that its rule leaves unchanged, changes, nulls out and fills.

    A value that is only converted to a date counts as unchanged.
    """
    before_after_df = df.select(
        *rules, *(rule.alias(f"_new_{column}") for column, rule in rules.items())
    )
    dtypes = dict(before_after_df.dtypes)
    impacts = []
    for column in rules:
        old, new = col(column), col(f"_new_{column}")
        is_date_conversion = (dtypes[column] == "date") != (
            dtypes[f"_new_{column}"] == "date"
        )
        changed_count = count_if(lit(False) if is_date_conversion else old != new)
        nulled_count = count_if(old.isNotNull() & new.isNull())
        filled_count = count_if(old.isNull() & new.isNotNull())
        impacts.append(
            struct(
                lit(column).alias("column_name"),
                (count("*") - changed_count - nulled_count - filled_count).alias(
                    "kept_rows"
                ),
                changed_count.alias("changed_rows"),
                nulled_count.alias("erased_rows"),
                filled_count.alias("filled_rows"),
            )
        )
    return before_after_df.agg(array(*impacts).alias("columns")).select(
        inline("columns")
    )


def _join_distinct_values(df: DataFrame, lookup: Lookup, right_col: str) -> DataFrame:
    """Join to the lookup's distinct values and their counts, so that duplicates do not fan out."""
    join_key = comparison_key(lookup.rows, lookup.key).alias(lookup.key)
    value_counts = lookup.rows.groupBy(join_key, right_col).agg(
        count("*").alias("_copies")
    )
    return inner_join_sources(df, [lookup._replace(rows=value_counts)])


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct value per column. Columns of the same type share one scan and shuffle."""
    unpivoted_df = df.select(posexplode(array(*columns)).alias("position", "value"))
    padded_count = lit(None)
    max_length = lit(None)
    if is_text(unpivoted_df, "value"):
        padded_count = count_if(has_stray_spaces("value", "both"))
        max_length = F.max(str_len("value"))
    return (
        unpivoted_df.groupBy(
            "position", comparison_key(unpivoted_df, "value").alias("key")
        )
        .agg(
            count("*").alias("rows"),
            padded_count.alias("padded"),
            max_length.alias("length"),
        )
        .withColumn("column_name", get(lit(list(columns)), "position"))
        .withColumn("is_null", isnull("key"))
        .select(*_VALUE_COUNTS_SCHEMA.names)
    )
