"""Data profiles of the raw tables and of conflicts between the two source systems."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from smeltery.functions import rules
from smeltery.functions.logic import case_when
from smeltery.operators import profiles
from smeltery.operators.joins import Lookup
from smeltery.operators.relational import union_with_label, sort_rows
from smeltery.plans.layers import Layers
from smeltery.schemas import BRONZE, CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS

_CODE_COLUMNS = {
    "cst_gndr": CUSTOMERS,
    "cst_marital_status": CUSTOMERS,
    "maintenance": CATEGORIES,
}
_MAPPED_COLUMNS = {
    "gen": (DEMOGRAPHICS, rules.standardize_erp_gender),
    "cntry": (LOCATIONS, rules.standardize_country),
}


def profile_raw_columns(layers: Layers) -> DataFrame:
    """Profile nulls, distinct values, padding and length for every column of the six raw tables."""
    table_profiles = {
        table: profiles.profile_columns(layers.bronze(table)) for table in BRONZE
    }
    return union_with_label("table_name", table_profiles)


def code_domains(layers: Layers) -> DataFrame:
    """Return the distinct values of the raw code columns, which the code mappings must cover."""
    domains = {
        column: profiles.profile_domain(layers.bronze(table), column)
        for column, table in _CODE_COLUMNS.items()
    }
    return union_with_label("column_name", domains)


def code_mappings(layers: Layers) -> DataFrame:
    """Return each raw ERP gender and country with its standardized value."""
    mappings = {
        column: profiles.profile_mapping(layers.bronze(table), column, rule)
        for column, (table, rule) in _MAPPED_COLUMNS.items()
    }
    return union_with_label("column_name", mappings)


def gender_conflicts(layers: Layers) -> DataFrame:
    """Return the CRM and ERP gender pairs found among customers, sorted, with conflicts flagged."""
    pairs = profiles.profile_source_conflicts(
        *_gender_sources(layers), "crm_gender", "erp_gender"
    )
    crm = col("crm_gender")
    erp = col("erp_gender")
    # The unpartitioned window is safe: three gender values per source give at most nine rows.
    numbered = pairs.withColumns(
        {
            "is_conflict": (crm != erp)
            & (crm != rules.UNKNOWN)
            & (erp != rules.UNKNOWN),
            "sort_no": row_number().over(Window.orderBy(crm, erp)),
        }
    )
    return sort_rows(numbered, [1, 2])


def gender_survivorship(layers: Layers) -> DataFrame:
    """Return the gender that gold selects for each CRM and ERP pair, with customer counts."""
    survivorship_rule = rules.prefer_source("crm_gender", "erp_gender")
    pairs = profiles.profile_survivorship(
        *_gender_sources(layers),
        "crm_gender",
        "erp_gender",
        rule=survivorship_rule,
        entity="cst_id",
    )
    source_cases = [
        (col(f"{system}_gender") != rules.UNKNOWN, system) for system in ("crm", "erp")
    ]
    return pairs.select(
        "crm_gender",
        "erp_gender",
        col("chosen").alias("chosen_gender"),
        case_when(source_cases, default="none").alias("chosen_from"),
        col("entity_count").alias("customer_count"),
    )


def _gender_sources(layers: Layers) -> tuple[DataFrame, Lookup]:
    crm = layers.silver(CUSTOMERS).withColumnRenamed("cst_gndr", "crm_gender")
    erp = layers.silver(DEMOGRAPHICS).withColumnRenamed("gen", "erp_gender")
    return crm, Lookup(erp, "cst_key", "cid")
