import pytest

from smeltery import schemas
from smeltery.cli import main
from smeltery.loads.bronze import SOURCE_FILES
from smeltery.registry import all_queries
from tests import shop
from tests.support import assert_matches_named_sql, assert_rows_equal


def test_load_check_query_and_export_end_to_end(spark, tmp_path, capsys):
    def run_cli(command: str, *args: str) -> str:
        main([command, str(tmp_path / "warehouse"), *args, "--as-of", "2026-01-01"])
        return capsys.readouterr().out

    assert "crm_sales_details/export.csv" in run_cli(
        "rebuild", shop.deliver(tmp_path / "delivery")
    )
    assert "|167 " in run_cli(
        "sql", "SELECT sum(sales_amount) FROM dwh_gold.fact_sales"
    )
    with pytest.raises(SystemExit, match="violations"):
        run_cli("check", "--strict")
    assert "check_foreign_keys" in capsys.readouterr().out
    assert_rows_equal(spark.table("dwh_ops.check_product_fanout"), [("PD-3", 2)])

    export_dir = run_cli("export", str(tmp_path / "exports")).strip()
    assert_rows_equal(
        spark.read.parquet(f"{export_dir}/dim_products"), shop.EXPECTED_PRODUCTS
    )

    shop.write_csv(tmp_path / "places.csv", ["AW-1,US"])
    run_cli("load-bronze", f"{schemas.LOCATIONS}={tmp_path}/places.csv")
    assert_rows_equal(spark.table(f"dwh_bronze.{schemas.LOCATIONS}"), [("AW-1", "US")])
    assert spark.table(f"dwh_bronze.{schemas.SALES}").count() == 4
    assert f"/bronze/{schemas.LOCATIONS}/" in run_cli("superseded")


def test_loads_source_system_layout_and_keeps_tables_on_invalid_input(
    spark, tmp_path, capsys
):
    def run_cli(command: str, source_dir: str, *options: str) -> None:
        main(
            [
                command,
                str(tmp_path / "warehouse"),
                str(tmp_path / source_dir),
                "--name",
                "safe",
                *options,
            ]
        )

    for table, path in SOURCE_FILES.items():
        shop.write_csv(tmp_path / "delivery" / path, shop.CSV_LINES[table])
    run_cli("rebuild", "delivery")
    assert "0 of 6 files were refused" in capsys.readouterr().out

    shop.write_csv(tmp_path / "wrong/notes.csv", ["a,b"])
    with pytest.raises(SystemExit, match="Nothing was changed"):
        run_cli("rebuild", "wrong")
    assert_rows_equal(spark.table("safe_gold.fact_sales"), shop.EXPECTED_FACT_SALES)

    # Write more files than the CLI displays; the last one is deliberately malformed.
    for file_index in range(120):
        lines = ["garbled"] * 11 if file_index == 119 else ["AW-1,US"]
        shop.write_csv(
            tmp_path / f"many/{schemas.LOCATIONS}/{file_index:03d}.csv", lines
        )
    run_cli("load-bronze", "many")
    assert "1 of 120 files were refused" in capsys.readouterr().out
    assert spark.table(f"safe_bronze.{schemas.SALES}").count() == 4
    run_cli("load-bronze", "wrong", "--allow-empty")
    assert spark.table(f"safe_bronze.{schemas.SALES}").count() == 0


def test_merges_and_streams_feeds_after_full_load(spark, extracts, tmp_path):
    for command, *args in [
        ["load-extracts", extracts],
        ["load-silver"],
        ["merge", extracts],
        ["stream", "daily_sales", extracts],
    ]:
        main([command, str(tmp_path), *args, "--name", "fed"])
    versions_df = spark.table(f"fed_silver.{schemas.PRODUCTS}").drop(schemas.LOADED_AT)
    assert_matches_named_sql(versions_df, "merge_product_versions", extracts)
    daily_sales_df = spark.table("fed_gold.daily_sales")
    assert_matches_named_sql(daily_sales_df, "stream_daily_sales", extracts)


def test_lists_queries_and_saves_query_output(spark, extracts, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["--output", f"{tmp_path}/keys", "query", "check_primary_keys", extracts])
    saved_df = spark.read.parquet(f"{tmp_path}/keys")
    assert_matches_named_sql(saved_df, "check_primary_keys", extracts)
