from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql.functions import col, explode, lit

from smeltery.functions import dates, logic, numbers, rules, text
from tests.support import create_df


def evaluate_expression(spark, data_type: str, expression: Column, values) -> dict:
    """Evaluate an expression over the `value` column and map each input to its result."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression).collect())


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            text.match_key,
            {"aw1 ": "AW1", " é": " É", "a\t": "A\t", "a\xa0": "A\xa0", None: None},
        ),
        (text.str_len, {" ab  ": 3, "": 0, "\U0001f600": 1, None: None}),
        (
            text.has_stray_spaces,
            {" a": True, "a ": False, "  ": False, "\ta": False, None: None},
        ),
        (
            rules.standardize_marital_status,
            {" s ": "Single", "M": "Married", "Single": "n/a", "": "n/a", None: "n/a"},
        ),
        (
            rules.standardize_crm_gender,
            {"f": "Female", "M ": "Male", "Male": "N/A", None: "N/A"},
        ),
        (
            rules.standardize_erp_gender,
            {" female": "Female", "m": "Male", "M\r": "N/A"},
        ),
        (
            rules.standardize_product_line,
            {
                "M": "Mountain",
                "r ": "Road",
                " s": "Other sales",
                "T": "Touring",
                "X": "N/A",
            },
        ),
        (
            rules.standardize_country,
            {
                "de ": "Germany",
                " usa": "United States",
                " France": " France",
                " ": " ",
                None: None,
            },
        ),
        (
            rules.strip_key_prefix,
            {
                "nasK1": "K1",
                "NASNASK1": "NASK1",
                " NASK1": " NASK1",
                "NAS": "",
                None: None,
            },
        ),
        (rules.strip_key_separators, {"-K--1": "K1", "K–1": "K–1", None: None}),
        (rules.category_code, {"BI-RB-BK-1": "BI_RB", "B-": "B_", None: None}),
        (rules.product_number, {"BI-RB-BK-1 ": "BK-1 ", "BI-RB": "", None: None}),
    ],
)
def test_text_rule(spark, rule, expected):
    assert evaluate_expression(spark, "string", rule("value"), expected) == expected


def test_flagging_trailing_spaces_requires_side_both(spark):
    assert evaluate_expression(
        spark, "string", text.has_stray_spaces("value", "both"), ["a "]
    ) == {"a ": True}
    with pytest.raises(ValueError, match="side"):
        text.has_stray_spaces("value", "trailing")


def test_in_list_ignores_case_and_trailing_spaces(spark):
    expected = {"GERMANY  ": True, " de": False, None: None}
    assert (
        evaluate_expression(
            spark, "string", text.in_list("value", ["de", "Germany"]), expected
        )
        == expected
    )


def test_case_when_falls_through_on_null_condition(spark):
    value = col("value")
    sign = logic.case_when([(value > 0, "plus"), (value >= 0, "zero")], default="other")
    expected = {1: "plus", 0: "zero", None: "other"}
    assert evaluate_expression(spark, "int", sign, expected) == expected


def test_repairs_amount_and_price_from_raw_values(spark):
    cases = {
        (50, 2, 25): (50, 25),
        (None, 2, 25): (50, 25),
        (0, 2, 25): (50, 25),
        (-50, 2, 25): (50, 25),
        (49, 2, 25): (50, 25),
        (7, 2, None): (7, 3),
        (-7, 2, None): (None, -3),
        (60, 2, -25): (50, 30),
        (50, 2, 0): (0, 25),
        (None, 2, -25): (50, None),
        (50, 0, None): (50, None),
        (50, 0, 25): (0, 25),
        (50, None, 25): (50, 25),
        (None, 2, None): (None, None),
        (1, 2, 2**31 - 1): (2**32 - 2, 2**31 - 1),
        (-(2**31), -1, -(2**31)): (-(2**31), 2**31),
    }
    sales_df = create_df(spark, "amount int, quantity int, price int", list(cases))
    repaired_cols = [
        rules.repair_sales_amount(*sales_df.columns),
        rules.repair_unit_price(*sales_df.columns),
    ]
    assert {
        row[:3]: row[3:] for row in sales_df.select("*", *repaired_cols).collect()
    } == cases


def test_int_divide_truncates_toward_zero(spark):
    expected = {2: 3, -2: -3, 0: None, None: None}
    assert (
        evaluate_expression(spark, "int", numbers.int_divide(lit(7), "value"), expected)
        == expected
    )


def test_int_to_date_matches_python_calendar(spark):
    years = [999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000, -2024]
    int_date = col("year") * 10000 + col("id").cast("int")
    candidates_df = spark.range(10000).withColumn("year", explode(lit(years)))
    converted_df = candidates_df.select(
        int_date, dates.int_to_date(int_date).alias("day")
    )
    year_starts = [date(year, 1, 1) for year in years if 1000 <= year <= 9999]
    valid_dates = [
        year_start + timedelta(offset)
        for year_start in year_starts
        for offset in range((date(year_start.year, 12, 31) - year_start).days + 1)
    ]
    expected = {int(f"{day:%Y%m%d}"): day for day in valid_dates}
    assert dict(converted_df.where("day IS NOT NULL").collect()) == expected


def test_int_date_status_reports_rejection_reason(spark):
    expected = {
        None: "missing",
        0: "missing",
        2010122: "wrong_length",
        -20101229: "wrong_length",
        -2010122: "impossible",
        20230230: "impossible",
        20240229: "valid",
    }
    assert (
        evaluate_expression(spark, "int", dates.int_date_status("value"), expected)
        == expected
    )


def test_parse_int_date_raises_only_on_nonexistent_dates(spark):
    expected = {0: None, 32154: None, 20240229: date(2024, 2, 29)}
    assert (
        evaluate_expression(spark, "int", dates.parse_int_date("value"), expected)
        == expected
    )
    with pytest.raises(PySparkException, match="20230230 is not a yyyyMMdd day"):
        evaluate_expression(spark, "int", dates.parse_int_date("value"), [20230230])


def test_nullify_future_dates_keeps_load_date(spark):
    today = date(2026, 1, 1)
    tomorrow = date(2026, 1, 2)
    cleaned_date = rules.nullify_future_dates("value", datetime(2026, 1, 1))
    assert evaluate_expression(spark, "date", cleaned_date, [today, tomorrow]) == {
        today: today,
        tomorrow: None,
    }


def test_load_timestamp_defaults_to_current_time(spark):
    now = spark.range(1).select(dates.load_timestamp()).first()[0]
    assert abs(now - datetime.now()) < timedelta(minutes=5)


def test_prefer_source_falls_back_when_primary_is_null_or_na(spark):
    cases = {
        ("Male", "Female"): "Male",
        ("N/A", "Female"): "Female",
        (None, "N/A"): "N/A",
        ("n/a ", None): "n/a",
    }
    sources_df = create_df(spark, "crm string, erp string", list(cases))
    rows = sources_df.select("*", rules.prefer_source("crm", "erp")).collect()
    assert {row[:2]: row[2] for row in rows} == cases
