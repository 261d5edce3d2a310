"""Query entry points for data quality checks, profiles and previews over an extract directory."""

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas
from smeltery.loads.bronze import Delivery
from smeltery.operators.dedupe import dedupe_by_key
from smeltery.plans.layers import Layers
from smeltery.quality import (
    certification,
    checks,
    differences,
    previews,
    profiles,
    reconciliation,
    scorecard,
)
from smeltery.sources.extracts import read_extract
from smeltery.storage.warehouse import Warehouse


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null customer and product IDs in the raw data."""
    return checks.primary_keys(Layers.of_extracts(spark, data_dir))


def check_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw last names, customer numbers and product names with a leading space."""
    return checks.whitespace(Layers.of_extracts(spark, data_dir))


def check_category_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category rows with a leading space in a description column."""
    return checks.category_whitespace(Layers.of_extracts(spark, data_dir))


def check_missing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw product versions with a missing cost."""
    return checks.missing_cost(Layers.of_extracts(spark, data_dir))


def check_birthdate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw birthdates that are too early or in the future."""
    return checks.birthdate_range(Layers.of_extracts(spark, data_dir))


def check_customer_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that fan out when joined to duplicate ERP rows."""
    return checks.customer_fanout(Layers.of_extracts(spark, data_dir))


def check_product_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product numbers with more than one current row."""
    return checks.product_fanout(Layers.of_extracts(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with no matching customer or product."""
    return checks.foreign_keys(Layers.of_extracts(spark, data_dir))


def check_version_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver product versions whose end date precedes their start date."""
    return checks.version_validity(Layers.of_extracts(spark, data_dir))


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose ship or due date precedes the order date."""
    return checks.date_order(Layers.of_extracts(spark, data_dir))


def check_measure_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose measures are still inconsistent after repair."""
    return checks.measure_consistency(Layers.of_extracts(spark, data_dir))


def check_order_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with multiple customers, multiple dates or a duplicate product."""
    return checks.order_integrity(Layers.of_extracts(spark, data_dir))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard checks, store their violations and return each check's pass/fail status."""
    return scorecard.run_checks(
        Warehouse.scratch(spark), Layers.of_extracts(spark, data_dir)
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length for every raw column."""
    return profiles.profile_raw_columns(Layers.of_extracts(spark, data_dir))


def profile_code_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values in the raw code columns."""
    return profiles.code_domains(Layers.of_extracts(spark, data_dir))


def profile_code_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw ERP genders and countries with their standardized values."""
    return profiles.code_mappings(Layers.of_extracts(spark, data_dir))


def profile_gender_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of CRM gender and ERP gender."""
    return profiles.gender_conflicts(Layers.of_extracts(spark, data_dir))


def profile_gender_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by the source system that supplies the surviving gender value."""
    return profiles.gender_survivorship(Layers.of_extracts(spark, data_dir))


def preview_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview product keys and ERP customer numbers before and after repair."""
    return previews.key_repairs(Layers.of_extracts(spark, data_dir))


def preview_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each integer date is parsed, with the reason for any null result."""
    return previews.sales_dates(read_extract(spark, data_dir, schemas.SALES))


def preview_product_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare derived product version end dates with the source end dates."""
    return previews.product_end_dates(read_extract(spark, data_dir, schemas.PRODUCTS))


def dedupe_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw customers by ID, including null, and report the input row count per ID."""
    customers_df = read_extract(spark, data_dir, schemas.CUSTOMERS)
    return dedupe_by_key(
        customers_df,
        ["cst_id"],
        ["cst_create_date"],
        drop_null_keys=False,
        count_as="row_count",
    )


def audit_measure_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's amount and price before and after repair."""
    return previews.audit_measure_repair(read_extract(spark, data_dir, schemas.SALES))


def sample_repairs_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 random order lines per repair type."""
    return previews.sample_repairs(read_extract(spark, data_dir, schemas.SALES))


def compare_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bronze and silver order lines with a quantity greater than one."""
    return reconciliation.compare_multi_unit_lines(Layers.of_extracts(spark, data_dir))


def cleansing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that each silver rule keeps, changes, sets to null or fills in."""
    return reconciliation.cleansing_impact(Layers.of_extracts(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales totals across bronze, silver and gold."""
    return reconciliation.reconcile_monthly_totals(Layers.of_extracts(spark, data_dir))


def publish_certified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or quarantine each order line, returning it once with any quarantine reason."""
    layers = Layers.of_extracts(spark, data_dir)
    return certification.publish_certified_sales(
        Warehouse.scratch(spark, in_catalog=True), layers
    )


def diff_full_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys inserted, deleted or updated if the CSV lines were to replace the extracts."""
    delivery = Delivery(read_extract(spark, data_dir, schemas.CSV_LINES))
    previous_bronze = Layers.of_extracts(spark, data_dir).bronze
    return differences.diff_deliveries(
        Warehouse.scratch(spark), delivery, previous_bronze
    )
