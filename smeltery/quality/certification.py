"""A certified fact table of valid order lines without fan-out, for figures that must reconcile.

The standard fact table is unfiltered: it retains lines with unknown keys and repeats a line for
every matching dimension row. Here, such lines are quarantined with a rejection reason instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from smeltery.functions.logic import any_of, case_when
from smeltery.operators.joins import Lookup, left_enrich, unique_lookup
from smeltery.operators.relational import (
    comparison_key,
    with_columns_no_pushdown,
    project_rename,
)
from smeltery.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from smeltery.plans.layers import Layers
from smeltery.quality.checks import date_faults, measure_violation_reason
from smeltery.schemas import SALES, SALES_DATES, SALES_MEASURES
from smeltery.storage.scratch import materialize
from smeltery.storage.warehouse import Warehouse

CERTIFIED = "certified"


def classify_sales_lines(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one fact row per silver line with a `verdict`. Only unambiguous keys are populated."""
    keys = (DIM_PRODUCTS.key, DIM_CUSTOMERS.key)
    lookups = map(
        _build_unique_key_lookup, FACT_SALES.lookups(products, customers), keys
    )
    match_counts = [col(f"{key}_matches") for key in keys]
    verdict = case_when(
        [
            (col("sls_ord_num").isNull(), "no_order_number"),
            (any_of(count.isNull() for count in match_counts), "unknown_key"),
            (any_of(count > 1 for count in match_counts), "ambiguous_key"),
            (col("sls_order_dt").isNull() | any_of(date_faults().values()), "bad_date"),
            (measure_violation_reason().isNotNull(), "bad_measure"),
        ],
        default=CERTIFIED,
    )
    cleansed = {column: column for column in (*SALES_DATES, *SALES_MEASURES)}
    classified = with_columns_no_pushdown(
        left_enrich(lines, lookups), cleansed
    ).withColumn("verdict", verdict)
    return project_rename(classified, FACT_SALES.columns, keep=["verdict"])


def publish_certified_sales(
    warehouse: Warehouse, layers: Layers | None = None
) -> DataFrame:
    """Replace `gold.certified_sales` and `ops.uncertified_sales`, and return both as stored.

    Every line is judged before either table changes. `layers` defaults to the warehouse's own.
    """
    layers = layers or Layers.of_warehouse(warehouse)
    classified = materialize(
        classify_sales_lines(layers.silver(SALES), *layers.dimensions), "judged"
    )
    is_valid = col("verdict") == CERTIFIED
    quarantined = warehouse.store(
        "ops", "uncertified_sales", classified.where(~is_valid)
    )
    published = warehouse.store(
        "gold", "certified_sales", classified.where(is_valid).drop("verdict")
    )
    return published.withColumn("verdict", lit(CERTIFIED)).unionByName(quarantined)


def _build_unique_key_lookup(dimension: Lookup, surrogate: str) -> Lookup:
    natural_key = comparison_key(dimension.rows, dimension.key).alias(dimension.key)
    key_counts = dimension.rows.groupBy(natural_key).agg(
        F.count("*").alias(f"{surrogate}_matches"),
        when(F.count("*") == 1, F.min(surrogate)).alias(surrogate),
    )
    return unique_lookup(key_counts, dimension.on, dimension.key)
