"""Post-load job that runs the data quality checks and builds a scorecard."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from smeltery.plans.layers import Layers
from smeltery.quality import checks
from smeltery.schemas import BIGINT, BOOLEAN, TEXT, schema_of
from smeltery.session import run_in_parallel, create_literal_df
from smeltery.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STANDARD_CHECKS = {
    "check_primary_keys": checks.primary_keys,
    "check_whitespace": checks.whitespace,
    "check_category_whitespace": checks.category_whitespace,
    "check_missing_cost": checks.missing_cost,
    "check_birthdate_range": checks.birthdate_range,
    "check_customer_fanout": checks.customer_fanout,
    "check_product_fanout": checks.product_fanout,
    "check_foreign_keys": checks.foreign_keys,
    "check_date_order": checks.date_order,
    "check_measure_consistency": checks.measure_consistency,
}

_SCORECARD_SCHEMA = schema_of(check_name=TEXT, violations=BIGINT, passed=BOOLEAN)


def run_checks(
    warehouse: Warehouse,
    layers: Layers | None = None,
    suite: Mapping[str, Callable[[Layers], DataFrame]] = STANDARD_CHECKS,
) -> DataFrame:
    """Run every check, store its violations as `ops.<check name>` and return the scorecard.

    `layers` defaults to the warehouse's layers. Violations are reported but do not fail the
    job.
    """
    layers = layers or Layers.of_warehouse(warehouse)

    def run_check(name: str) -> tuple:
        violation_count = warehouse.store("ops", name, suite[name](layers)).count()
        log.info("%s: %d violations", name, violation_count)
        return name, violation_count, violation_count == 0

    return create_literal_df(
        warehouse.spark,
        run_in_parallel(warehouse.spark, run_check, suite),
        _SCORECARD_SCHEMA,
    )
