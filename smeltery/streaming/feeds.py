"""Start streaming jobs by name, reading their feeds from the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.plans.layers import Layers
from smeltery.schemas import CSV_LINES, CUSTOMER_FEED, CUSTOMERS, SALES_FEED
from smeltery.sources.extracts import stream_extract
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming import bronze, customers, monitor, sales

STREAMS = (
    "bronze_lines",
    "fact_sales",
    "distinct_lines",
    "daily_sales",
    "fault_windows",
    "customer_records",
    "waiting_lines",
)


def start_feed_stream(
    name: str,
    warehouse: Warehouse,
    layers: Layers,
    data_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start one of STREAMS. `layers` provides the static tables for stream-static joins."""

    def read_feed(table: str) -> DataFrame:
        return stream_extract(warehouse.spark, data_dir, table)

    match name:
        case "bronze_lines":
            return bronze.stream_bronze(warehouse, read_feed(CSV_LINES), interval)
        case "fact_sales":
            return sales.stream_fact(
                warehouse, read_feed(SALES_FEED), *layers.dimensions, interval
            )
        case "distinct_lines":
            return sales.stream_distinct_lines(
                warehouse, read_feed(SALES_FEED), interval
            )
        case "daily_sales":
            return sales.stream_daily_sales(warehouse, read_feed(SALES_FEED), interval)
        case "fault_windows":
            return monitor.stream_fault_windows(
                warehouse, read_feed(SALES_FEED), interval
            )
        case "customer_records":
            return customers.stream_customer_records(
                warehouse, read_feed(CUSTOMER_FEED), interval
            )
        case "waiting_lines":
            inputs = (
                read_feed(SALES_FEED),
                read_feed(CUSTOMER_FEED),
                layers.bronze(CUSTOMERS),
            )
            return customers.stream_waiting_lines(warehouse, *inputs, interval)
    raise ValueError(f"stream must be one of {STREAMS}, not {name!r}")
