"""String helpers that follow source system semantics: case and trailing spaces are ignored.

Only U+0020 counts as a space. Tabs, carriage returns and non-breaking spaces are significant.
"""

from collections.abc import Iterable, Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    length,
    lit,
    rtrim,
    substring,
    trim,
    try_element_at,
    upper,
)

from smeltery.functions.logic import ColumnOrName, as_column

Side = Literal["leading", "both"]


def match_key(text: ColumnOrName) -> Column:
    """Normalize text for comparing, joining, grouping and sorting: right-trim and uppercase it."""
    return upper(rtrim(text))


def match_key_sql(text: str) -> str:
    """Return the SQL equivalent of `match_key`, for use in view definitions."""
    return f"upper(rtrim({text}))"


def str_len(value: ColumnOrName) -> Column:
    """Return the character count, excluding trailing spaces. Numbers are cast to string first."""
    return length(rtrim(as_column(value).cast("string")))


def is_non_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-space character. Return null for null input."""
    return rtrim(text) != ""


def in_list(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether the text matches any of `values`, ignoring case and trailing spaces."""
    return match_key(text).isin([value.rstrip(" ").upper() for value in values])


def has_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Check whether the text starts with `prefix`, ignoring case."""
    return upper(substring(text, 1, len(prefix))) == prefix.upper()


def has_stray_spaces(text: ColumnOrName, side: Side = "leading") -> Column:
    """Check whether the text has untrimmed spaces.

    By default only leading spaces are checked, because trailing spaces do not affect matching.
    """
    if side not in ("leading", "both"):
        raise ValueError(f"side must be 'leading' or 'both', not {side!r}")
    return trim(text) != (rtrim(text) if side == "leading" else as_column(text))


def map_codes(
    code: ColumnOrName, labels: Mapping[str, str], default: Column | str
) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces. Use `default` if unmapped."""
    entries = [
        lit(item) for key, label in labels.items() for item in (key.upper(), label)
    ]
    label = try_element_at(create_map(*entries), upper(trim(code)))
    return coalesce(label, lit(default))
