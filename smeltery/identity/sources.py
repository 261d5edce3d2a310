"""Reconcile customers across the CRM and the two ERP tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from smeltery.functions.logic import any_of, is_true
from smeltery.functions.rules import CRM_GENDERS
from smeltery.functions.text import match_key, is_non_blank
from smeltery.operators.dedupe import dedupe_by_key
from smeltery.operators.joins import Lookup, inner_join_sources
from smeltery.operators.relational import union_with_label
from smeltery.plans.layers import Layers
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS, LOADED_AT, LOCATIONS


def customers_in_all_systems(layers: Layers) -> DataFrame:
    """Return customers present in all three tables, with the attributes from each."""
    erp_lookups = [
        Lookup(layers.silver(table), "cst_key", "cid")
        for table in (DEMOGRAPHICS, LOCATIONS)
    ]
    return inner_join_sources(layers.silver(CUSTOMERS), erp_lookups).drop(LOADED_AT)


def source_coverage(layers: Layers) -> DataFrame:
    """Return customer numbers that do not have exactly one row in each of the three tables."""
    keys_by_source = {
        "crm_rows": layers.silver(CUSTOMERS).select(col("cst_key").alias("cid")),
        "demographic_rows": layers.silver(DEMOGRAPHICS).select("cid"),
        "location_rows": layers.silver(LOCATIONS).select("cid"),
    }
    return (
        union_with_label("source", keys_by_source)
        .where(col("cid").isNotNull())
        .groupBy(match_key("cid").alias("customer_number"))
        .agg(
            *(
                count_if(col("source") == source).alias(source)
                for source in keys_by_source
            )
        )
        .where(any_of(col(source) != 1 for source in keys_by_source))
    )


def golden_customers(dim_customers_df: DataFrame) -> DataFrame:
    """Return each customer's most complete dimension row, with a `candidate_rows` count.

    The completeness score adds one point each for a country, a known gender and a birthdate. Ties
    are broken by the smallest `customer_key`.
    """
    completeness_checks = [
        is_non_blank("country"),
        col("gender").isin(*CRM_GENDERS.values()),
        col("birthdate").isNotNull(),
    ]
    completeness_score = sum(
        is_true(check).cast("int") for check in completeness_checks
    )
    return dedupe_by_key(
        dim_customers_df,
        ["customer_id"],
        [-completeness_score, "customer_key"],
        count_as="candidate_rows",
    )
