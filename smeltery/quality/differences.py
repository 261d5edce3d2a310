"""Diff a new full delivery against bronze to preview what a reload would change."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from smeltery.functions.logic import case_when
from smeltery.functions.numbers import total
from smeltery.loads.bronze import ALL_TABLES, Delivery
from smeltery.operators.relational import comparison_key, union_with_label
from smeltery.session import run_in_parallel
from smeltery.storage.warehouse import Warehouse


def diff_deliveries(
    warehouse: Warehouse,
    delivery: Delivery,
    read_old: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Return the keys a delivery inserts, deletes or changes in all six tables, with row counts.

    The changed rows overwrite `ops.<table>_changes`; bronze is not modified. `read_old` returns
    the previous raw rows for a table name and defaults to reading the warehouse's bronze layer.
    """

    def diff_table(table: str) -> DataFrame:
        old_df = read_old(table) if read_old else warehouse.bronze(table).read()
        changes = changed_rows(old_df, delivery.accepted_rows(table))
        return summarize_changes_by_key(
            old_df, warehouse.store("ops", f"{table}_changes", changes)
        )

    summaries = run_in_parallel(warehouse.spark, diff_table, ALL_TABLES)
    return union_with_label("table_name", dict(zip(ALL_TABLES, summaries, strict=True)))


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs, with `removed_rows` and `added_rows`.

    Signed counts are partially aggregated before a single shuffle, whereas two set differences
    would each shuffle both inputs.
    """
    delta = col("gain")
    signed = old.withColumn("gain", lit(-1)).unionByName(new.withColumn("gain", lit(1)))
    net_changes = (
        signed.groupBy(*old.columns).agg(F.sum(delta).alias("gain")).where(delta != 0)
    )
    counts = {
        "removed_rows": greatest(-delta, lit(0)),
        "added_rows": greatest(delta, lit(0)),
    }
    return net_changes.withColumns(counts).drop("gain")


def summarize_changes_by_key(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate the output of `changed_rows` by the first column, normalized if it is text."""
    key = comparison_key(old, old.columns[0]).cast("string").alias("key_value")
    count_columns = ["old_rows", "removed_rows", "added_rows"]
    combined = old.select(key, lit(1).alias("old_rows")).unionByName(
        changes.select(key, *count_columns[1:]), allowMissingColumns=True
    )
    totals = combined.groupBy("key_value").agg(
        *(total(name).alias(name) for name in count_columns)
    )
    old_rows, removed, added = map(col, count_columns)
    new_rows = old_rows - removed + added
    kind = case_when(
        [(old_rows == 0, "inserted"), (new_rows == 0, "deleted")], default="changed"
    )
    return totals.where(removed + added > 0).select(
        "key_value",
        kind.alias("change_kind"),
        old_rows,
        new_rows.alias("new_rows"),
        removed,
        added,
    )
