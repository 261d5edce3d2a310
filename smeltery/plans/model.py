"""Declarative definitions of dimension and fact tables.

Jobs need gold as DataFrames, and catalog views need it as SQL text. Both are derived from one
definition, so they cannot drift apart.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from smeltery.functions.text import match_key_sql
from smeltery.operators.cleansing import filter_current_versions
from smeltery.operators.joins import Lookup, left_enrich
from smeltery.operators.numbering import assign_surrogate_key, surrogate_key_sql
from smeltery.operators.relational import project_rename
from smeltery.operators.skew import HotKeys
from smeltery.schemas import LOADED_AT
from smeltery.storage.scratch import materialize


class JoinSpec(NamedTuple):
    """A left join to `table`, matching its `key` column to the source's `on` column."""

    table: str
    on: str
    key: str
    is_text: bool = True

    def comparable_sql(self, column: str) -> str:
        """Return the SQL join key for a column on either side, normalized if it is text."""
        return match_key_sql(column) if self.is_text else column


@dataclass(frozen=True)
class GoldModel:
    """A gold table definition: a silver source, its lookup joins and its output columns.

    `columns` maps each output name to a SQL expression. `valid_until` names the end date column of
    a versioned source, which is filtered to current versions. For a dimension, `key` names the
    leading surrogate key column, assigned in ascending order of the SQL expressions in
    `key_order`. Views salt hot keys using the source column `spread_by`.
    """

    name: str
    source: str
    links: tuple[JoinSpec, ...]
    columns: Mapping[str, str]
    valid_until: str | None = None
    key: str | None = None
    key_order: tuple[str, ...] = ()
    spread_by: str | None = None

    @property
    def inputs(self) -> list[str]:
        """The input table names, in the order that `joined` and `build` expect."""
        return [self.source, *(join.table for join in self.links)]

    def source_rows(self, source: DataFrame) -> DataFrame:
        """Return the source rows, filtered to current versions if the source is versioned."""
        return (
            filter_current_versions(source, self.valid_until)
            if self.valid_until
            else source
        )

    def lookups(self, *lookup_dfs: DataFrame) -> list[Lookup]:
        """Pair each lookup table with its join keys."""
        return [
            Lookup(df.drop(LOADED_AT), join.on, join.key)
            for join, df in zip(self.links, lookup_dfs, strict=True)
        ]

    def joined(
        self,
        source: DataFrame,
        *lookup_dfs: DataFrame,
        keep_keys: bool = False,
        wide: bool = False,
        drawn_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join the source to its lookups, without assigning surrogate keys or renaming columns."""
        source_df = self.source_rows(source).drop(LOADED_AT)
        return left_enrich(
            source_df, self.lookups(*lookup_dfs), keep_keys, wide, drawn_from
        )

    def build(
        self, source: DataFrame, *lookup_dfs: DataFrame, gap_free: bool = True
    ) -> DataFrame:
        """Build the table. `gap_free=False` skips a sort; keys are unique but not consecutive."""
        df = self.joined(source, *lookup_dfs)
        if not self.key:
            return project_rename(df, self.columns)
        if gap_free:
            keyed = assign_surrogate_key(
                df, [F.expr(expr) for expr in self.key_order], self.key
            )
        else:
            keyed = materialize(
                df.withColumn(self.key, monotonically_increasing_id()), "keyed"
            )
        return project_rename(keyed, {self.key: self.key, **self.columns})

    def view_sql(
        self,
        catalog_name: Callable[[str], str],
        num_buckets: int,
        hot_keys: Mapping[JoinSpec, HotKeys],
    ) -> str:
        """Return the catalog view query. Surrogate keys are assigned in `num_buckets` buckets.

        `hot_keys` are the source's skewed join keys. Results stay correct if they become stale.
        """
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in self.columns.items()
        )
        tables = {table: catalog_name(table) for table in self.inputs}
        if not self.key:
            return f"SELECT {select_list} {self._from_clause(tables, hot_keys)}"
        # A view cannot detect hot keys up front, so collapse duplicate lookup rows before joining.
        lookup_tables = [join.table for join in self.links]
        for table in lookup_tables:
            tables[table] = (
                f"(SELECT *, count(*) AS copies FROM {tables[table]} GROUP BY ALL)"
            )
        copies = " * ".join(
            ["1", *(f"coalesce({table}.copies, 1)" for table in lookup_tables)]
        )
        sort_key = f"struct({', '.join(self.key_order)})"
        from_clause = self._from_clause(tables, hot_keys)
        query = f"SELECT {select_list}, {sort_key} AS place, {copies} AS copies {from_clause}"
        return surrogate_key_sql(query, self.key, list(self.columns), num_buckets)

    def _from_clause(
        self, tables: Mapping[str, str], hot_keys: Mapping[JoinSpec, HotKeys]
    ) -> str:
        clauses = [f"FROM {tables[self.source]} AS {self.source}"]
        for index, join in enumerate(self.links):
            left_key = join.comparable_sql(f"{self.source}.{join.on}")
            right_key = join.comparable_sql(f"{join.table}.{join.key}")
            table = tables[join.table]
            condition = f"{left_key} = {right_key}"
            if skewed_keys := hot_keys.get(join):
                num_salts = skewed_keys.pieces_sql(join.comparable_sql(join.key))
                table = f"(SELECT *, explode(sequence(0, {num_salts} - 1)) AS piece FROM {table})"
                salt = (
                    f"pmod(hash({self.spread_by}), {skewed_keys.pieces_sql(left_key)})"
                )
                condition += f" AND {salt} = {join.table}.piece"
            elif any(previous.on == join.on for previous in self.links[:index]):
                # Spark only splits skewed partitions in a join with its own shuffle, so force one.
                condition += (
                    f" AND hash({left_key}, {index}) = hash({right_key}, {index})"
                )
            clauses.append(f"LEFT JOIN {table} AS {join.table} ON {condition}")
        if self.valid_until:
            clauses.append(f"WHERE {self.valid_until} IS NULL")
        return " ".join(clauses)
