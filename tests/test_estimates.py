"""Tests that compare sketch estimates and samples with exact results."""

from collections import Counter, defaultdict

from smeltery import plain_sql
from smeltery.quality.queries import sample_repairs_for_review
from smeltery.reports import queries, sketches
from tests.support import to_multiset, run_sql, sample_dir


def load_silver_sales(data_dir: str) -> list[dict]:
    return run_sql(plain_sql.statement("silver_sales"), data_dir).to_pylist()


def test_approx_distinct_buyers_within_five_percent(spark, extracts):
    for data_dir in (extracts, sample_dir("sf0.1")):
        buyers_by_period = defaultdict(list)
        for line in load_silver_sales(data_dir):
            order_date = line["sls_order_dt"]
            buyer_id = line["sls_cust_id"]
            if order_date and buyer_id is not None:
                buyers_by_period["month", order_date.replace(day=1)].append(buyer_id)
                buyers_by_period["year", order_date.replace(month=1, day=1)].append(
                    buyer_id
                )
                buyers_by_period["all", None].append(buyer_id)
        estimates = queries.approx_distinct_buyers(spark, data_dir).collect()
        assert Counter(row[:2] for row in estimates) == Counter(buyers_by_period.keys())
        for row in estimates:
            exact_count = len(set(buyers_by_period[row[:2]]))
            assert row.line_count == len(buyers_by_period[row[:2]])
            assert abs(row.buyer_estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_order_value_quantiles_within_rank_tolerance(spark, extracts):
    for data_dir in (extracts, sample_dir("sf0.1")):
        lines_by_order = defaultdict(list)
        for line in load_silver_sales(data_dir):
            if line["sls_ord_num"] is not None:
                lines_by_order[line["sls_ord_num"].rstrip(" ").upper()].append(line)
        values_by_year = defaultdict(list)
        for lines in lines_by_order.values():
            if order_dates := [
                line["sls_order_dt"] for line in lines if line["sls_order_dt"]
            ]:
                values_by_year[min(order_dates).year].append(
                    sum(line["sls_sales"] or 0 for line in lines)
                )

        estimates = queries.approx_order_value_quantiles(spark, data_dir).collect()
        assert len(estimates) == len(values_by_year) * len(sketches.PERCENTILES)
        for year, percentile, count, estimate in estimates:
            assert (
                count == len(values_by_year[year]) and estimate in values_by_year[year]
            )
            min_rank = 1 + sum(value < estimate for value in values_by_year[year])
            max_rank = sum(value <= estimate for value in values_by_year[year])
            tolerance = 0.005 * count + 1
            assert (
                min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
            )


def test_finds_heavy_hitters_among_many_rare_keys(spark):
    sales_df = spark.range(200_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 3 = 0 THEN NULL WHEN id < 3000 THEN -1 WHEN id < 4495 THEN -2
                ELSE id END AS sls_cust_id""",
        """CASE id % 100 WHEN 0 THEN 'top' WHEN 1 THEN 'TOP '
                ELSE string(id) END AS sls_prd_key""",
    )
    heavy_hitters = {
        row[:2]: row[2:] for row in sketches.find_heavy_hitters(sales_df).collect()
    }
    exact_counts = {("sls_cust_id", "-1"): 2000, ("sls_prd_key", "TOP"): 4000}
    assert heavy_hitters.keys() == exact_counts.keys()
    for key, (estimate, total_lines) in heavy_hitters.items():
        assert (
            total_lines == 200_000
            and abs(estimate - exact_counts[key]) <= 0.005 * total_lines
        )


def test_reports_sample_data_heavy_hitters_within_tolerance(spark):
    lines = load_silver_sales(sample_dir("sf0.01"))
    exact_counts = Counter(
        (column, str(line[column]).rstrip(" ").upper())
        for line in lines
        for column in ("sls_cust_id", "sls_prd_key")
        if line[column] is not None
    )
    estimates = queries.approx_heavy_keys(spark, sample_dir("sf0.01")).collect()
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.01 * len(lines)
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in estimates}
    for row in estimates:
        assert row.total_lines == len(lines) and exact_counts[row[:2]] >= 0.005 * len(
            lines
        )
        assert abs(row.line_estimate - exact_counts[row[:2]]) <= 0.005 * len(lines)


def test_repair_sample_is_stratified_subset_of_audit_rows(spark, extracts):
    repair_types = {
        (True, True): "both",
        (True, False): "amount",
        (False, True): "price",
    }
    audit_rows = to_multiset(
        run_sql(plain_sql.statement("audit_measure_repair"), extracts)
    )
    population = Counter(
        (repair_types.get(row[-2:], "none"), *row[:-2]) for row in audit_rows.elements()
    )
    stratum_sizes = Counter(line[0] for line in population.elements())

    sample = list(to_multiset(sample_repairs_for_review(spark, extracts)).elements())
    assert Counter((row[0], *row[3:]) for row in sample) <= population
    assert sorted(row[:3] for row in sample) == sorted(
        (repair_type, i + 1, size)
        for repair_type, size in stratum_sizes.items()
        for i in range(min(size, 100))
    )
