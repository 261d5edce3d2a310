"""Model entry points. Each trains on a directory of extracts.

Predictions cover a holdout period just before the load time, so they can be compared with actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.models import costs, demand, repeat_purchase, segments
from smeltery.plans.layers import Layers
from smeltery.schemas import PRODUCTS, SALES

LAST_HALF_YEAR_START = date(2025, 7, 1)
LAST_QUARTER_START = date(2025, 10, 1)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with orders to one of five RFM (recency, frequency, monetary) segments."""
    layers = Layers.of_extracts(spark, data_dir)
    return segments.segment_customers(layers.silver(SALES), layers.as_of.date())


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prior customer's probability of ordering in the last half year, with the outcome."""
    layers = Layers.of_extracts(spark, data_dir)
    horizon = layers.as_of.date() - LAST_HALF_YEAR_START
    return repeat_purchase.predict_repeat_purchase(
        layers.silver(SALES), LAST_HALF_YEAR_START, horizon
    )


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per category for each month of the last quarter."""
    sales = Layers.of_extracts(spark, data_dir).unsorted_star.sales
    return demand.forecast_category_demand(sales, LAST_QUARTER_START)


def impute_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product version with a cost estimated from other products."""
    return costs.impute_product_cost(
        Layers.of_extracts(spark, data_dir).bronze(PRODUCTS)
    )
