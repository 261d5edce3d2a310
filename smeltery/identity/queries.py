"""Customer identity resolution queries that run on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.identity import duplicates, sources
from smeltery.plans.gold import DIM_CUSTOMERS
from smeltery.plans.layers import Layers
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS
from smeltery.sources.extracts import read_extract


def customers_in_all_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers present in the CRM and both ERP tables."""
    return sources.customers_in_all_systems(Layers.of_extracts(spark, data_dir))


def customer_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer numbers that are missing or duplicated in any of the three source tables."""
    return sources.source_coverage(Layers.of_extracts(spark, data_dir))


def golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete dimension row for each customer."""
    return sources.golden_customers(
        Layers.of_extracts(spark, data_dir).dimension(DIM_CUSTOMERS)
    )


def match_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer ids that probably belong to the same person."""
    layers = Layers.of_extracts(spark, data_dir)
    return duplicates.find_probable_duplicates(
        layers.silver(CUSTOMERS), layers.silver(DEMOGRAPHICS)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared customer numbers."""
    return duplicates.build_identity_clusters(read_extract(spark, data_dir, CUSTOMERS))
