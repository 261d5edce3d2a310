"""Validate numbered CSV lines against a declared schema and parse them into typed rows.

The exports use a simple CSV dialect: line 1 is a header, every comma is a delimiter, fields map
to columns by position, quotes and spaces are literal data, an empty field is null and one
trailing carriage return is stripped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    left,
    length,
    lit,
    size,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, StructType

from smeltery.functions.logic import case_when
from smeltery.operators.relational import with_columns_no_pushdown
from smeltery.schemas import BIGINT, DATE, INT, MAX_TEXT_LENGTH, TEXT, TIMESTAMP

MAX_BAD_LINES = 10

# Spark's casts accept padding, partial dates and time zones, so validate the format first.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TYPE_PATTERNS = {
    INT: _INTEGER_PATTERN,
    BIGINT: _INTEGER_PATTERN,
    DATE: _DATE_PATTERN,
    TIMESTAMP: f"{_DATE_PATTERN}( {_TIME_PATTERN})?",
}

# Fast path for values that are always valid: numbers too short to overflow and dates that exist in
# every year. Nearly all lines qualify, so a single regex match replaces per-field validation.
_FAST_PATH_DATE_PATTERN = "[1-9][0-9]{3}-(?!02-29|02-3|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
_FAST_PATH_PATTERNS = {
    TEXT: f"[^,]{{0,{MAX_TEXT_LENGTH}}}+",
    INT: "[0-9]{0,9}+",
    BIGINT: "[0-9]{0,18}+",
    DATE: f"(?:{_FAST_PATH_DATE_PATTERN})?",
    TIMESTAMP: f"(?:{_FAST_PATH_DATE_PATTERN}(?: {_TIME_PATTERN})?)?",
}


def target_table() -> Column:
    """Return a line's target table name: the part of file_path before the first slash."""
    return when(col("file_path").contains("/"), substring_index("file_path", "/", 1))


def filter_lines_for_table(lines_df: DataFrame, table: str) -> DataFrame:
    """Filter lines by target table, using a predicate that is pushed down to the file scan."""
    return lines_df.where(col("file_path").startswith(f"{table}/"))


def good_rows(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line that matches the schema into a typed row, keeping its file_path."""
    typed_columns = [
        when(field != "", field).try_cast(column.dataType).alias(column.name)
        for column, field in zip(schema, _fields(schema), strict=True)
    ]
    is_valid = _matches_fast_path(schema) | _first_error_position(schema).isNull()
    return (
        _split_fields(lines_df, schema)
        .where(is_valid)
        .select("file_path", *typed_columns)
    )


def bad_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the data lines that fail validation, with the reason and first invalid column."""
    reasons = [
        "too_long" if column.dataType == TEXT else "bad_value" for column in schema
    ]
    error_position = col("fault")
    return (
        _split_fields(lines_df.where(~_matches_fast_path(schema)), schema)
        .withColumn("fault", _first_error_position(schema))
        .where(error_position.isNotNull())
        .select(
            "file_path",
            "line_no",
            get(lit(["field_count", *reasons]), error_position).alias("reason"),
            get(lit([None, *schema.names]), error_position).alias("column_name"),
            "line_text",
        )
    )


def find_rejected_files(
    bad_lines_df: DataFrame, max_errors: int = MAX_BAD_LINES
) -> DataFrame:
    """Return the file_path of each file with more than `max_errors` bad lines."""
    return (
        bad_lines_df.groupBy("file_path")
        .count()
        .where(col("count") > max_errors)
        .select("file_path")
    )


def _matches_fast_path(schema: StructType) -> Column:
    unsupported = [
        column.name for column in schema if column.dataType not in _FAST_PATH_PATTERNS
    ]
    if unsupported:
        raise ValueError(
            f"CSV files cannot hold the types of the columns {unsupported}"
        )
    line_pattern = ",".join(_FAST_PATH_PATTERNS[column.dataType] for column in schema)
    return col("line_text").rlike(rf"\A{line_pattern}\r?\z")


def _split_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    text = col("line_text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    fields = split(stripped_text, ",", len(schema) + 1)
    return with_columns_no_pushdown(
        lines_df.where(col("line_no") != 1), {"fields": fields}
    )


def _fields(schema: StructType) -> list[Column]:
    return [get("fields", position) for position in range(len(schema))]


def _first_error_position(schema: StructType) -> Column:
    """Return 0 for a wrong field count, else the first invalid column (1-based), else null."""
    error_conditions = [size("fields") != len(schema)]
    error_conditions += [
        _is_invalid_field(field, column.dataType)
        for column, field in zip(schema, _fields(schema), strict=True)
    ]
    return case_when(
        (condition, position) for position, condition in enumerate(error_conditions)
    )


def _is_invalid_field(field: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return length(field) > MAX_TEXT_LENGTH
    is_malformed = ~field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    return (field != "") & (is_malformed | field.try_cast(data_type).isNull())
