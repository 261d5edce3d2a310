"""Tests that evaluate the ML models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, rtrim, upper, when

from smeltery.functions.text import match_key
from smeltery.models.costs import impute_product_cost
from smeltery.models.demand import forecast_category_demand
from smeltery.models.repeat_purchase import predict_repeat_purchase
from smeltery.models.segments import segment_customers
from smeltery.plans.layers import Layers
from smeltery.plans.silver import cleanse_sales
from smeltery.schemas import PRODUCTS, SALES
from tests import awkward
from tests.support import assert_rows_equal, to_multiset, extract, create_df, sample_dir

TODAY = date(2026, 1, 1)
CUTOFF = date(2025, 7, 1)
QUARTER = date(2025, 10, 1)


@pytest.fixture(scope="module")
def layers(spark) -> Layers:
    return Layers.of_extracts(spark, sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def lines(spark, layers):
    return cleanse_sales(
        layers.bronze(SALES).union(extract(spark, SALES, awkward.ROWS[SALES]))
    )


def order_days(sales_df) -> dict[int, set[date]]:
    days_by_customer = defaultdict(set)
    for customer_id, day in (
        sales_df.select("sls_cust_id", "sls_order_dt").dropna().collect()
    ):
        days_by_customer[customer_id].add(day)
    return days_by_customer


def test_segments_are_compact_and_ordered_by_spend(lines):
    customers_pdf = (
        segment_customers(lines, TODAY).toArrow().to_pandas().set_index("customer_id")
    )
    prior_days = order_days(lines.where(col("sls_order_dt") < TODAY))
    assert customers_pdf.order_days.to_dict() == {
        customer_id: len(days) for customer_id, days in prior_days.items()
    }
    expected_recency = {
        customer_id: (TODAY - max(days)).days
        for customer_id, days in prior_days.items()
    }
    assert customers_pdf.recency_days.to_dict() == expected_recency

    features = np.log1p(
        customers_pdf.drop(columns="segment").clip(lower=0).to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
    assert ((features - centroids[customers_pdf.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_identical_customers_get_same_segment_and_probability(spark):
    rows = [
        ("A", "P", customer_id, 20240101, 0, 0, None, -1, 5) for customer_id in range(3)
    ]
    sales_df = cleanse_sales(extract(spark, SALES, rows))
    assert_rows_equal(
        segment_customers(sales_df, TODAY), [(n, 731, 1, -5, 0) for n in range(3)]
    )
    predictions_df = predict_repeat_purchase(sales_df, CUTOFF, TODAY - CUTOFF)
    assert_rows_equal(predictions_df, [(n, 1, False, 0.2) for n in range(3)])


def test_repeat_purchase_prediction_uses_only_pre_cutoff_sales(lines):
    predictions_df = predict_repeat_purchase(lines, CUTOFF, TODAY - CUTOFF)
    expected = [
        (
            customer_id,
            sum(day < CUTOFF for day in days),
            any(CUTOFF <= day < TODAY for day in days),
        )
        for customer_id, days in order_days(lines).items()
        if min(days) < CUTOFF
    ]
    assert_rows_equal(predictions_df.drop("probability"), expected)

    customers_pdf = predictions_df.toArrow().to_pandas()
    positives, negatives = (
        customers_pdf.probability[customers_pdf.bought_again == label]
        for label in (True, False)
    )
    assert (positives.to_numpy()[:, None] > negatives.to_numpy()).mean() >= 0.8
    assert customers_pdf.probability.mean() == pytest.approx(
        customers_pdf.bought_again.mean(), abs=0.1
    )

    pre_cutoff_df = lines.where(col("sls_order_dt") < CUTOFF)
    baseline_df = predict_repeat_purchase(pre_cutoff_df, CUTOFF, TODAY - CUTOFF)
    assert_rows_equal(
        baseline_df.drop("bought_again"),
        to_multiset(predictions_df.drop("bought_again")),
    )


def test_model_is_fitted_when_history_is_shorter_than_horizon(spark):
    sales_df = Layers.of_extracts(spark, sample_dir("sf0.1")).silver(SALES)
    recent_df = sales_df.where(
        "sls_order_dt >= '2025-01-01' OR sls_order_dt < '2000-01-01'"
    )
    customers_pdf = (
        predict_repeat_purchase(recent_df, CUTOFF, TODAY - CUTOFF).toArrow().to_pandas()
    )

    def compute_auc(scores) -> float:
        positives, negatives = (
            scores[customers_pdf.bought_again == label].to_numpy()
            for label in (True, False)
        )
        return (1 + np.sign(positives[:, None] - negatives).mean()) / 2

    assert (
        compute_auc(customers_pdf.probability)
        >= compute_auc(customers_pdf.order_days) - 0.01
        > 0.65
    )
    assert customers_pdf.probability.mean() == pytest.approx(
        customers_pdf.bought_again.mean(), abs=0.1
    )


def test_forecast_does_not_underestimate_bulk_category(spark):
    days = [TODAY - timedelta(days_ago) for days_ago in range(1, 823)]
    rows = [("Pallets", day, 100) for day in days] + [
        ("Socks", day, 1) for day in days
    ] * 250
    sales_df = create_df(spark, "category string, order_date date, quantity int", rows)
    for row in forecast_category_demand(sales_df, QUARTER).collect():
        assert row.forecast_units == pytest.approx(row.actual_units, rel=0.03)


@pytest.mark.parametrize(("sample", "tolerance"), [("sf0.01", 0.35), ("sf0.1", 0.15)])
def test_forecast_error_is_within_tolerance(spark, sample, tolerance):
    sales_df = Layers.of_extracts(spark, sample_dir(sample)).star.sales
    forecast = forecast_category_demand(sales_df, QUARTER).collect()
    absolute_error = sum(abs(row.forecast_units - row.actual_units) for row in forecast)
    assert absolute_error <= tolerance * sum(row.actual_units for row in forecast)


def test_forecast_ignores_future_rows_and_date_and_quantity_outliers(spark):
    days = [QUARTER - timedelta(days_ago) for days_ago in range(1, 1097)]
    clean_rows = [("Tents ", day, 2 if day.month == 12 else 1) for day in days]
    dirty_rows = [("tents", date(1900, 1, 1), 5), ("tents", date(2025, 9, 9), 10**6)]
    dirty_rows += [
        ("Relics", date(1900, 1, 1), None),
        (None, days[0], 1),
        ("Tents", None, 1),
    ]
    future_rows = [("TENTS", date(2025, 11, 2), 700), ("Novelties", QUARTER, 1)]

    def run_forecast(rows: list[tuple]) -> list:
        sales_df = create_df(
            spark, "category string, order_date date, quantity int", rows
        )
        return sorted(forecast_category_demand(sales_df, QUARTER).collect())

    baseline = run_forecast(clean_rows + dirty_rows)
    with_future = run_forecast(clean_rows + dirty_rows + future_rows)
    assert [row.category for row in with_future] == ["RELICS"] * 3 + ["TENTS"] * 3
    assert [row.actual_units for row in with_future] == [0, 0, 0, 0, 700, 0]
    forecast_units = [row.forecast_units for row in with_future]
    assert forecast_units == [row.forecast_units for row in baseline]
    assert forecast_units == pytest.approx([0, 0, 0, 31, 30, 62], rel=0.1)


def test_cost_imputation_is_accurate_without_target_leakage(spark, layers):
    raw_df = layers.bronze(PRODUCTS).union(
        extract(spark, PRODUCTS, awkward.ROWS[PRODUCTS])
    )
    imputed_df = impute_product_cost(raw_df)
    assert_rows_equal(
        imputed_df.drop("estimated_cost"),
        to_multiset(raw_df.select("prd_id", "prd_key", "prd_cost")),
    )
    rows = imputed_df.collect()
    assert all(0 < row.estimated_cost < math.inf for row in rows)
    relative_errors = [
        abs(row.estimated_cost / row.prd_cost - 1)
        for row in rows
        if (row.prd_cost or 0) > 0
    ]
    assert np.mean(np.array(relative_errors) <= 0.25) >= 0.65

    target_key = Counter(row.prd_key for row in rows if row.prd_key).most_common(1)[0][
        0
    ]
    is_target = upper(rtrim("prd_key")) == target_key
    inflated_df = raw_df.withColumn(
        "prd_cost", when(is_target, 10**6).otherwise(col("prd_cost"))
    )
    before, after = (
        sorted(row.estimated_cost for row in result_df.where(is_target).collect())
        for result_df in (imputed_df, impute_product_cost(inflated_df))
    )
    assert after == pytest.approx(before, rel=1e-9)


def test_cost_imputation_handles_large_vocabulary(spark):
    rng = Random(2)
    costs = [rng.randint(10, 5_000) for _ in range(1_500)]
    rows = [
        (n, f"K{n}", f"Word{n % 1_500}", costs[n % 1_500], "R", None, None)
        for n in range(30_000)
    ]
    imputed_df = impute_product_cost(extract(spark, PRODUCTS, rows))
    assert imputed_df.where(
        "abs(estimated_cost / prd_cost - 1) <= 0.25"
    ).count() >= 0.95 * len(rows)


@pytest.mark.parametrize("cost", [None, 1, 7])
def test_cost_imputation_handles_constant_or_null_costs(spark, cost):
    raw_df = extract(
        spark, PRODUCTS, [(n, f"K{n}", None, cost, None, None, None) for n in range(20)]
    )
    estimates = [row.estimated_cost for row in impute_product_cost(raw_df).collect()]
    assert estimates == pytest.approx([cost or 1] * 20)
