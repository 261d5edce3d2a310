"""Tests that compare every exact query with its reference SQL statement run in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from smeltery import plain_sql, schemas
from smeltery.registry import all_queries
from tests.support import assert_matches_named_sql, append_parquet, settings

QUERIES = all_queries()
EXACT_QUERIES = [name for name in QUERIES if name in plain_sql.names()]
APPROXIMATE_QUERIES = sorted(QUERIES.keys() - EXACT_QUERIES)


@pytest.fixture(scope="module")
def empty_extracts(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in schemas.EXTRACTS:
        append_parquet(data_dir, table, [])
    return str(data_dir)


def compare(spark, name: str, data_dir: str) -> None:
    assert_matches_named_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, extracts) -> dict[str, Future]:
    """Run the selected comparisons four at a time, since each is too small to saturate Spark."""
    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, spark, name, extracts) for name in query_names
        }


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "load_silver",
        "rebuild_warehouse",
        "export_fact_by_month",
        "quality_scorecard",
        "profile_columns",
        "cleansing_impact",
        "customer_identity_clusters",
        "stable_customer_keys",
        "category_sales_rollup",
        "product_abc_classes",
        "sales_at_product_version",
        "products_bought_together",
        "stream_bronze_files",
        "stream_daily_sales",
    ],
)
def test_query_matches_reference_sql_on_empty_extracts(spark, empty_extracts, name):
    compare(spark, name, empty_extracts)


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_on_empty_extracts(
    spark, empty_extracts, name
):
    assert QUERIES[name](spark, empty_extracts).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "bronze_products",
        "star_sales",
        "preview_product_end_dates",
        "stream_quality_monitor",
    ],
)
def test_results_do_not_depend_on_ansi_mode_or_time_zone(spark, extracts, name):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with settings(spark, conf_overrides):
        compare(spark, name, extracts)
