from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from smeltery import schemas
from smeltery.loads import setup
from smeltery.loads.silver import load_silver_table
from smeltery.loads.gold import publish_gold
from smeltery.schemas import LOCATIONS
from smeltery.storage import catalog
from smeltery.storage.scratch import materialize
from smeltery.storage.warehouse import Warehouse
from tests.support import assert_rows_equal, extract, settings

FIRST, SECOND = ("K-1", "DE"), ("K-2", None)


def make_failing_locations_df(spark):
    """Return a DataFrame that raises on its last row, so a write fails partway through."""
    cid = when(col("id") == 999, raise_error("source broke")).otherwise(lit("K-9"))
    return spark.range(1000, numPartitions=4).select(
        cid.alias("cid"), lit("US").alias("cntry")
    )


@pytest.mark.parametrize("write", ["full_refresh", "append_rows"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.bronze(LOCATIONS)
    table.full_refresh(extract(spark, LOCATIONS, [FIRST]))
    with pytest.raises(PySparkException, match="source broke"):
        getattr(table, write)(make_failing_locations_df(spark), "second")
    assert_rows_equal(table.read(), [FIRST])
    assert_rows_equal(warehouse.scan_table("bronze", LOCATIONS), [FIRST])

    getattr(table, write)(extract(spark, LOCATIONS, [SECOND]), "second")
    expected = [SECOND] if write == "full_refresh" else [FIRST, SECOND]
    assert_rows_equal(warehouse.scan_table("bronze", LOCATIONS), expected)


def test_append_resolves_columns_by_name_and_is_idempotent_only_with_label(
    spark, warehouse
):
    table = warehouse.bronze(LOCATIONS)
    for _ in range(2):
        table.append_rows(extract(spark, LOCATIONS, [FIRST]).select("cntry", "cid"))
        table.append_rows(extract(spark, LOCATIONS, [SECOND]), "monday")
    assert_rows_equal(table.read(), [FIRST, FIRST, SECOND])


def test_readers_keep_snapshot_during_full_refresh(spark, warehouse):
    table = warehouse.bronze(LOCATIONS)
    table.full_refresh(extract(spark, LOCATIONS, [FIRST, SECOND]))
    snapshot_df = table.read()
    table.full_refresh(snapshot_df.dropna())
    assert_rows_equal(snapshot_df, [FIRST, SECOND])
    assert_rows_equal(table.read(), [FIRST])
    (superseded_dir,) = warehouse.superseded_folders()
    assert all(Path(superseded_dir).name in file for file in snapshot_df.inputFiles())


def test_write_rejects_schema_mismatch(spark, warehouse):
    invalid_df = extract(spark, LOCATIONS, [FIRST]).withColumn("cid", lit(1))
    with pytest.raises(
        ValueError, match=r"missing \['cid:string'\], unexpected \['cid:int'\]"
    ):
        warehouse.bronze(LOCATIONS).full_refresh(invalid_df)


@pytest.mark.parametrize("label", ["_hidden", "../elsewhere", "a*"])
def test_labels_must_be_plain_folder_names(spark, warehouse, label):
    with pytest.raises(ValueError, match="label"):
        warehouse.bronze(LOCATIONS).append_rows(
            extract(spark, LOCATIONS, [FIRST]), label
        )


def test_warehouse_name_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="lower-case letter"):
        Warehouse(spark, str(tmp_path), "sales; DROP")


def test_reopened_warehouse_discovers_tables_from_root_path(spark, tmp_path):
    root = str(tmp_path / "Anna's 100% warehouse")
    Warehouse(spark, root).bronze(LOCATIONS).full_refresh(
        extract(spark, LOCATIONS, [FIRST])
    )
    reopened = Warehouse(spark, root, "reopened")
    setup.init_warehouse(reopened)
    assert_rows_equal(spark.table(f"reopened_bronze.{LOCATIONS}"), [FIRST])
    reopened.bronze(LOCATIONS).full_refresh(extract(spark, LOCATIONS, [SECOND]))
    assert_rows_equal(spark.table(f"reopened_bronze.{LOCATIONS}"), [SECOND])


def test_reset_clears_only_target_warehouse(spark, warehouse, tmp_path):
    other_warehouse = Warehouse(
        spark, str(tmp_path / "neighbour"), f"{warehouse.name}_bronze"
    )
    for wh in (warehouse, other_warehouse):
        wh.bronze(LOCATIONS).full_refresh(extract(spark, LOCATIONS, [FIRST]))
    warehouse.store("silver", "leftover", spark.range(1))
    publish_gold(warehouse)
    files_before = set(tmp_path.rglob("*"))

    setup.init_warehouse(warehouse, reset=True)
    counts_df = (
        setup.describe_tables(warehouse)
        .select("layer", "table_name", "row_count")
        .distinct()
    )
    expected = [
        (layer, table, 0) for layer in ("bronze", "silver") for table in schemas.BRONZE
    ]
    assert_rows_equal(counts_df, expected)
    assert catalog.list_tables(spark, warehouse.namespace("gold")) == []
    assert_rows_equal(other_warehouse.scan_table("bronze", LOCATIONS), [FIRST])
    assert files_before <= set(tmp_path.rglob("*"))


def test_reset_refuses_to_drop_managed_tables(spark, warehouse):
    warehouse.bronze(LOCATIONS).full_refresh(extract(spark, LOCATIONS, [FIRST]))
    spark.range(1).write.saveAsTable(warehouse.catalog_name("gold", "notes"))
    with pytest.raises(ValueError, match="managed tables"):
        warehouse.reset()
    assert_rows_equal(warehouse.scan_table("gold", "notes"), [(0,)])
    assert_rows_equal(warehouse.scan_table("bronze", LOCATIONS), [FIRST])


def test_recreating_one_layer_leaves_other_layer_unchanged(spark, warehouse):
    warehouse.bronze(LOCATIONS).full_refresh(extract(spark, LOCATIONS, [FIRST]))
    load_silver_table(warehouse, LOCATIONS, extract(spark, LOCATIONS, [FIRST]))
    setup.create_silver_tables(warehouse)
    assert_rows_equal(warehouse.scan_table("silver", LOCATIONS), [])
    assert_rows_equal(warehouse.scan_table("bronze", LOCATIONS), [FIRST])
    assert catalog.list_tables(spark, warehouse.namespace("silver")) == sorted(
        schemas.SILVER
    )

    load_silver_table(warehouse, LOCATIONS, extract(spark, LOCATIONS, [FIRST]))
    setup.create_bronze_tables(warehouse)
    assert_rows_equal(warehouse.scan_table("bronze", LOCATIONS), [])
    assert warehouse.scan_table("silver", LOCATIONS).count() == 1


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, conf):
        materialized_df = materialize(spark.range(3), "numbers")
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
