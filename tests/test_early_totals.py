"""Tests that the demographic cube pre-aggregates order lines before any join or shuffle."""

from datetime import date, datetime

import pytest

from smeltery import schemas
from smeltery.operators import joins
from smeltery.plans.gold import Star
from smeltery.plans.layers import Layers
from smeltery.reports.queries import demographic_sales_cube
from tests.support import (
    assert_matches_named_sql,
    assert_rows_equal,
    to_multiset,
    append_parquet,
    settings,
    count_shuffled_rows,
)

# Synthetic data. Product TWIN has two current versions, and customer 1 has multiple ERP rows.
DAY = date(1980, 1, 1)
START = datetime(2024, 1, 1)
SALES_LINES = [
    ("SO1", product, customer, *[20250101] * 3, amount, amount and 1, amount)
    for product in ("TWIN", "twin ", "SOLE", "UNKNOWN", "", None)
    for customer in (1, 2, 3, 99, None)
    for amount in (5, None)
] * 50
TABLES = {
    schemas.CUSTOMERS: [
        (n, f"K{n}", "A", "B", "S", None, DAY) for n in (1, 2, 2, 3, 4, None)
    ],
    schemas.DEMOGRAPHICS: [
        ("K1", DAY, "F"),
        ("K1", None, "M"),
        ("K2", DAY, "F"),
        ("K2", DAY, "F"),
    ],
    schemas.LOCATIONS: [("K1", "DE"), ("K1", "US"), ("K2", "DE"), (None, "US")],
    schemas.PRODUCTS: [
        (1, key, "Tent", 1, "M", START, None)
        for key in ("AA-AA-TWIN", "BB-BB-twin", "AA-AA-SOLE", None)
    ],
    schemas.CATEGORIES: [("AA_AA", "Tents", "Small", "No")],
}


def write_source_tables(data_dir, sales_lines: list[tuple]) -> str:
    for table, rows in {**TABLES, schemas.SALES: sales_lines}.items():
        append_parquet(data_dir, table, rows)
    return str(data_dir)


@pytest.mark.parametrize("lines", [SALES_LINES, []], ids=["odd", "empty"])
def test_cube_aggregates_by_customer_before_shuffle(spark, tmp_path, lines):
    data_dir = write_source_tables(tmp_path, lines)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cube_df = demographic_sales_cube(spark, data_dir)
        assert_matches_named_sql(cube_df, "demographic_sales_cube", data_dir)
        assert count_shuffled_rows(cube_df) < len(SALES_LINES) / 10


def test_pre_aggregated_totals_match_fact_table_despite_hash_collisions(
    spark, extracts, monkeypatch
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 1)
    star = Layers.of_extracts(spark, extracts).unsorted_star
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        totals_df = star.customer_totals()
        assert count_shuffled_rows(totals_df) < star.lines.count()
    assert_rows_equal(totals_df, to_multiset(Star.customer_totals(star)))
