"""Publish the star schema as catalog views over the stored silver tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from smeltery import schemas
from smeltery.operators.skew import find_hot_keys_of_each, get_shuffle_partitions
from smeltery.plans.gold import DIMENSIONS, FACT_SALES, MODELS, Star
from smeltery.plans.model import GoldModel
from smeltery.schemas import BIGINT, INT, TEXT, schema_of
from smeltery.session import run_in_parallel, create_literal_df
from smeltery.storage import catalog
from smeltery.storage.scratch import materialize
from smeltery.storage.tables import StoredTable
from smeltery.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Dimension views assign surrogate keys in slices. The slice count scales with the publishing cluster.
_SLICES_PER_TASK = 8
_MAX_SLICES = 8192

_REPORT_SCHEMA = schema_of(
    view_name=TEXT, column_count=INT, row_count=BIGINT, source_rows=BIGINT
)


def publish_gold(warehouse: Warehouse) -> None:
    """Create or replace the three gold views, dimensions first.

    The views are not materialized, so they reflect later silver loads without being republished.
    The fact view handles skew for the customer and product keys that are hot at publish time, so
    republish if those change.
    """

    def get_catalog_name(table: str) -> str:
        return warehouse.catalog_name(
            "silver" if table in schemas.SILVER else "gold", table
        )

    order_lines = warehouse.silver(FACT_SALES.source).read()
    links = FACT_SALES.links
    join_keys = [expr(link.comparable_sql(link.on)) for link in links]
    hot_keys = dict(
        zip(links, find_hot_keys_of_each(order_lines, join_keys), strict=True)
    )
    run_in_parallel(
        warehouse.spark, StoredTable.attach, map(warehouse.silver, schemas.SILVER)
    )
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(warehouse.spark), _MAX_SLICES
    )
    for model in MODELS:
        view = get_catalog_name(model.name)
        catalog.create_or_replace_view(
            warehouse.spark,
            view,
            model.view_sql(get_catalog_name, num_slices, hot_keys),
        )
        log.info("published %s", view)


def is_published(warehouse: Warehouse) -> bool:
    """Return whether all three gold views exist in this session's catalog."""
    views = (warehouse.catalog_name("gold", model.name) for model in MODELS)
    return all(map(warehouse.spark.catalog.tableExists, views))


def read_published_star(warehouse: Warehouse) -> Star:
    """Return the star schema exposed by the published views.

    Each dimension view is read once, and the surrogate key lookups also fetch the dimension
    attributes. Joining the fact view back to the dimensions would double the order line shuffles.
    """

    def read_dimension(model: GoldModel) -> DataFrame:
        return materialize(warehouse.scan_table("gold", model.name), model.name)

    dimensions = run_in_parallel(warehouse.spark, read_dimension, DIMENSIONS)
    order_lines = warehouse.scan_table("silver", FACT_SALES.source)
    stored_lines = warehouse.silver(FACT_SALES.source).stored_lines()
    return Star.from_lines(order_lines, *dimensions, wide=True, drawn_from=stored_lines)


def describe_views(warehouse: Warehouse) -> DataFrame:
    """Report each view's size and its silver source row count. Extra rows indicate join fan-out."""

    def describe_view(model: GoldModel) -> tuple:
        view_df = warehouse.scan_table("gold", model.name)
        source_df = model.source_rows(warehouse.scan_table("silver", model.source))
        return model.name, len(view_df.columns), view_df.count(), source_df.count()

    return create_literal_df(
        warehouse.spark,
        run_in_parallel(warehouse.spark, describe_view, MODELS),
        _REPORT_SCHEMA,
    )
