import gzip
from collections import defaultdict
from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest

from smeltery import schemas
from smeltery.loads.bronze import load_bronze
from smeltery.schemas import DEMOGRAPHICS, LOCATIONS
from smeltery.sources import csv_lines
from smeltery.sources.csv_files import read_csv_folder, read_csv_source
from tests.shop import write_csv
from tests.support import (
    assert_matches_named_sql,
    assert_rows_equal,
    extract,
    sample_dir,
    settings,
)

NUMBER_NAME_SCHEMA = schemas.schema_of(number=schemas.INT, name=schemas.TEXT)


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    lines = ["" if n % 7 == 0 else f"{n},{'é' * (n % 300)}\r" for n in range(2000)]
    write_csv(tmp_path / "big" / "a+b 100%.CSV", lines)
    (tmp_path / "big" / "notes.txt").write_text("not a CSV file")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        lines_df = read_csv_folder(spark, str(tmp_path)).where("line_no > 1")
    assert_rows_equal(
        lines_df, [("big/a+b 100%.CSV", *line) for line in enumerate(lines, start=2)]
    )


def test_preserves_spaces_and_quotes_and_reads_empty_fields_as_null(spark, tmp_path):
    write_csv(tmp_path / "names.csv", ['1,"q"', "-2,  ", ",", "+3,a\rb"], "\r\n")
    df = read_csv_source(spark, str(tmp_path / "names.csv"), NUMBER_NAME_SCHEMA)
    assert_rows_equal(df, [(1, '"q"'), (-2, "  "), (None, None), (3, "a\rb")])


def test_skips_malformed_lines_up_to_max_errors(spark, tmp_path):
    # Deliberately malformed test input.
    malformed_lines = ["x,text for a number", "1", "1,too,many", "1," + "x" * 51, ""]
    write_csv(tmp_path / "names.csv", ["1,good", *malformed_lines])
    assert_rows_equal(
        read_csv_source(spark, str(tmp_path), NUMBER_NAME_SCHEMA, max_errors=5),
        [(1, "good")],
    )
    with pytest.raises(ValueError, match="names.csv has more than 4 bad lines"):
        read_csv_source(spark, str(tmp_path), NUMBER_NAME_SCHEMA, max_errors=4)


def test_accepts_valid_dates_and_rejects_invalid_dates(spark):
    lines, valid_dates, rejected_line_nos = [], [], []
    for line_no, date_parts in enumerate(
        product([900, 1900, 2023, 2024], range(14), range(33)), 2
    ):
        lines.append(("days.csv", line_no, "{:04}-{:02}-{:02}".format(*date_parts)))
        try:
            valid_dates.append((date(*date_parts),))
        except ValueError:
            rejected_line_nos.append((line_no,))
    lines_df = extract(spark, schemas.CSV_LINES, lines)
    schema = schemas.schema_of(day=schemas.DATE)
    assert_rows_equal(csv_lines.good_rows(lines_df, schema).select("day"), valid_dates)
    assert_rows_equal(
        csv_lines.bad_lines(lines_df, schema).select("line_no"), rejected_line_nos
    )


def test_supports_per_table_paths_and_gzip_files(spark, warehouse, tmp_path):
    write_csv(tmp_path / "erp" / "people.csv", ["K1,,F", "K2,yesterday,M"])
    (tmp_path / "erp" / "places.csv.gz").write_bytes(gzip.compress(b"header\nK-1,DE"))
    paths = {
        DEMOGRAPHICS: f"{tmp_path}/erp/people.csv",
        LOCATIONS: f"{tmp_path}/erp/places*",
    }
    load_bronze(warehouse, paths, tables=list(paths))
    assert_rows_equal(warehouse.bronze(DEMOGRAPHICS).read(), [("K1", None, "F")])
    assert_rows_equal(warehouse.bronze(LOCATIONS).read(), [("K-1", "DE")])
    rejected_row = (
        DEMOGRAPHICS + paths[DEMOGRAPHICS],
        3,
        "bad_value",
        "bdate",
        "K2,yesterday,M",
        False,
    )
    assert_rows_equal(warehouse.scan_table("ops", "quarantine"), [rejected_row])


def test_csv_directory_load_matches_reference_sql(warehouse, tmp_path):
    data_dir = sample_dir("sf0.001")
    lines_by_file = defaultdict(list)
    for line in (
        pq.read_table(f"{data_dir}/extract_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        lines_by_file[line["file_path"]].append(line["line_text"])
    for path, lines in lines_by_file.items():
        write_csv(tmp_path / "delivery" / path, lines[1:])

    results = {
        "load_bronze": load_bronze(warehouse, tmp_path / "delivery"),
        "bronze_rejects": warehouse.scan_table("ops", "quarantine"),
        "bronze_customers": warehouse.scan_table("bronze", schemas.CUSTOMERS),
        "bronze_sales": warehouse.scan_table("bronze", schemas.SALES),
        "bronze_categories": warehouse.scan_table("bronze", schemas.CATEGORIES),
    }
    for query_name, result_df in results.items():
        assert_matches_named_sql(result_df, query_name, data_dir)
