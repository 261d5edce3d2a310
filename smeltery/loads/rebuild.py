"""Rebuild the entire warehouse in a single job."""

from datetime import datetime

from pyspark.sql import DataFrame

from smeltery.loads.bronze import Source, load_bronze
from smeltery.loads.gold import publish_gold
from smeltery.loads.setup import init_warehouse
from smeltery.loads.silver import load_silver
from smeltery.storage.warehouse import Warehouse


def rebuild_warehouse(
    warehouse: Warehouse,
    source: Source,
    as_of: datetime | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Load a CSV delivery through bronze and silver, publish gold and return a per-file report.

    Every stage is a full refresh, so previous contents and interrupted runs do not affect the
    result. Readers see a table's old rows until it is replaced. For tables missing from the
    delivery, see the `allow_empty` parameter of `load_bronze`.
    """
    init_warehouse(warehouse)
    file_report = load_bronze(warehouse, source, allow_empty=allow_empty)
    load_silver(warehouse, as_of)
    publish_gold(warehouse)
    return file_report
