"""End-to-end warehouse tests, from CSV ingestion to publishing and exporting the star schema."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from smeltery import schemas
from smeltery.loads import queries
from smeltery.loads.bronze import Delivery, load_bronze, load_source_delivery
from smeltery.loads.export import export_star, read_export
from smeltery.loads.gold import read_published_star
from smeltery.loads.rebuild import rebuild_warehouse
from smeltery.loads.silver import load_silver
from smeltery.plans import gold, silver
from smeltery.plans.layers import Layers
from smeltery.quality.certification import publish_certified_sales
from smeltery.quality.checks import stored_foreign_keys
from smeltery.quality.differences import diff_deliveries
from smeltery.quality.profiles import gender_survivorship
from smeltery.sources.csv_files import read_csv_folder
from smeltery.sources.extracts import verify_extracts
from smeltery.storage.warehouse import Warehouse
from tests import shop
from tests.support import assert_matches_named_sql, assert_rows_equal, to_multiset


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("shop")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"), "shop")
    rebuild_warehouse(warehouse, shop.deliver(base_dir / "delivery"), shop.LOAD_TIME)
    return warehouse


def test_gold_views_are_queryable_by_catalog_name(spark, built):
    assert_rows_equal(
        spark.sql("SELECT * FROM shop_gold.dim_customers"), shop.EXPECTED_CUSTOMERS
    )
    assert_rows_equal(
        spark.sql("SELECT * FROM shop_gold.dim_products"), shop.EXPECTED_PRODUCTS
    )
    assert_rows_equal(
        spark.sql("SELECT * FROM shop_gold.fact_sales"), shop.EXPECTED_FACT_SALES
    )


def test_filtering_a_view_preserves_surrogate_keys(spark, built):
    filtered_df = spark.sql(
        "SELECT customer_key FROM shop_gold.dim_customers WHERE first_name = 'Kim'"
    )
    assert_rows_equal(filtered_df, [(3,)])


def test_dataframe_star_schema_matches_views(built):
    layers = Layers.of_warehouse(built)
    customers_df = gold.dim_customers(*map(layers.silver, gold.DIM_CUSTOMERS.inputs))
    products_df = gold.dim_products(*map(layers.silver, gold.DIM_PRODUCTS.inputs))
    assert_rows_equal(customers_df, shop.EXPECTED_CUSTOMERS)
    assert_rows_equal(products_df, shop.EXPECTED_PRODUCTS)
    assert_rows_equal(
        gold.fact_sales(layers.silver(schemas.SALES), products_df, customers_df),
        shop.EXPECTED_FACT_SALES,
    )
    assert_rows_equal(layers.star.sales, to_multiset(read_published_star(built).sales))


def test_failed_rebuild_can_be_rerun_and_views_reflect_reloads(
    warehouse, tmp_path, monkeypatch, caplog
):
    def raise_connection_error(*_):
        raise ConnectionError("cluster lost")

    delivery = shop.deliver(tmp_path / "delivery")
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setitem(silver.TRANSFORMS, schemas.PRODUCTS, raise_connection_error)
        rebuild_warehouse(warehouse, delivery, shop.LOAD_TIME)
    rebuild_warehouse(warehouse, delivery, shop.LOAD_TIME)
    assert_rows_equal(
        warehouse.scan_table("gold", "fact_sales"), shop.EXPECTED_FACT_SALES
    )

    bronze_table = warehouse.bronze(schemas.CUSTOMERS)
    bronze_table.full_refresh(bronze_table.read().where("cst_id > 2"))
    with caplog.at_level("INFO", "smeltery"):
        load_silver(warehouse)
    assert {f"loaded silver {table}" for table in schemas.SILVER} <= set(
        caplog.messages
    )
    keys_df = warehouse.scan_table("gold", "fact_sales").select(
        "order_number", "customer_key"
    )
    assert_rows_equal(keys_df.dropna(), [("SO3", 1), ("SO3", 1)])
    load_times = {
        warehouse.silver(table).read().first()[schemas.LOADED_AT]
        for table in schemas.SILVER
    }
    assert len(load_times) == 1 and load_times != {shop.LOAD_TIME}


def test_export_replaces_previous_export_atomically(spark, built, tmp_path):
    star = Layers.of_warehouse(built).star
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_export(spark, path)
    export_star(star, path)

    failing_products_df = star.products.where(raise_error("disk full").isNull())
    updated_fact_df = star.fact.withColumn("order_date", lit(date(2020, 5, 17)))
    with pytest.raises(PySparkException, match="disk full"):
        export_star(
            gold.Star.from_fact(updated_fact_df, star.customers, failing_products_df),
            path,
        )
    assert_rows_equal(
        read_export(spark, path).fact.drop("order_month"), shop.EXPECTED_FACT_SALES
    )

    export_dir = export_star(
        gold.Star.from_fact(updated_fact_df, star.customers, star.products), path
    )
    partitions = Path(urlparse(export_dir).path).glob("fact_sales/order_month=*")
    assert [partition.name for partition in partitions] == ["order_month=2020-05-01"]
    assert_rows_equal(
        read_export(spark, path).fact.select("order_month"), [(date(2020, 5, 1),)] * 5
    )
    assert_rows_equal(read_export(spark, path).customers, shop.EXPECTED_CUSTOMERS)


@pytest.mark.parametrize(
    "query", [queries.dim_customers, queries.dim_products, queries.fact_sales]
)
def test_gold_query_replaces_existing_temp_view(spark, extracts, query):
    view_name = f"gold_{query.__name__}"
    spark.range(1).createOrReplaceTempView(view_name)
    query(spark, extracts)
    assert_matches_named_sql(spark.table(view_name), query.__name__, extracts)


def test_detects_orphaned_foreign_keys_in_stored_fact(built):
    star = Layers.of_warehouse(built).star
    star_with_orphans = gold.Star.from_fact(
        star.fact, star.customers.where("customer_key != 2"), star.products
    )
    expected = [
        ("dim_customers", "SO2"),
        ("dim_customers", "SO4"),
        ("dim_products", "SO4"),
    ]
    assert_rows_equal(
        stored_foreign_keys(star_with_orphans).select("missing_from", "order_number"),
        expected,
    )


def test_recertifying_overwrites_fact_and_quarantine_tables(spark, built):
    for _ in range(2):
        publish_certified_sales(built)
    assert_rows_equal(
        spark.table("shop_gold.certified_sales"), shop.EXPECTED_FACT_SALES[:1]
    )
    quarantined_df = spark.table("shop_ops.uncertified_sales").select(
        "order_number", "verdict"
    )
    assert_rows_equal(
        quarantined_df,
        [("SO2", "bad_date"), ("SO3", "ambiguous_key"), ("SO4", "unknown_key")],
    )


def test_diff_compares_delivery_with_bronze_without_loading_it(spark, built, tmp_path):
    shop.deliver(tmp_path)
    location_lines = shop.CSV_LINES[schemas.LOCATIONS]
    shop.write_csv(
        tmp_path / schemas.LOCATIONS / "export.csv",
        [*location_lines[1:], "aw-1,US", "aw-1,US"],
    )
    changes_df = diff_deliveries(built, Delivery(read_csv_folder(spark, str(tmp_path))))
    assert_rows_equal(changes_df, [(schemas.LOCATIONS, "AW-1", "changed", 1, 2, 1, 2)])
    stored_changes_df = spark.table(f"shop_ops.{schemas.LOCATIONS}_changes")
    assert_rows_equal(stored_changes_df, [("AW-1", "DE", 1, 0), ("aw-1", "US", 0, 2)])
    assert built.bronze(schemas.LOCATIONS).read().count() == len(location_lines)


def test_missing_and_rejected_source_files_leave_tables_unchanged(warehouse, tmp_path):
    load_bronze(warehouse, shop.deliver(tmp_path / "first"))
    shop.write_csv(tmp_path / "next/SOURCE_ERP/loc_a101.CSV", ["AW-1,"])
    # Synthetic, deliberately malformed CSV rows.
    shop.write_csv(tmp_path / "next/source_crm/prd_info.csv", ["garbled"] * 11)
    report_df = load_source_delivery(warehouse, str(tmp_path / "next")).drop(
        "file_path"
    )
    outcomes = {table: tuple(rest) for table, *rest in report_df.collect()}
    assert outcomes[schemas.LOCATIONS] == ("loaded", 4, 1, 1)
    assert outcomes[schemas.PRODUCTS][:3] == ("refused", 5, 5)
    assert outcomes[schemas.CATEGORIES] == ("missing", 2, 2, 0)


def test_gender_survivorship_is_sorted(built):
    pairs = [
        row[:2] for row in gender_survivorship(Layers.of_warehouse(built)).collect()
    ]
    assert pairs == [("Male", "Female"), ("N/A", "Female"), ("N/A", "N/A")]


def test_rejects_extract_missing_a_schema_column(spark, tmp_path):
    spark.range(1).toDF("cst_id").write.parquet(
        f"{tmp_path}/{schemas.CUSTOMERS}.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns .*cst_key"):
        verify_extracts(spark, str(tmp_path))
