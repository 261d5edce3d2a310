"""Monitor the order feed's data quality for time windows with an unusually high fault rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, window
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.dates import int_to_date
from smeltery.functions.logic import any_of, is_true
from smeltery.functions.numbers import widened
from smeltery.schemas import BIGINT, BOOLEAN, SALES_DATES, TIMESTAMP, schema_of
from smeltery.storage.tables import StoredTable
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.sinks import start_stream

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

_FAULT_WINDOWS_SCHEMA = schema_of(
    window_start=TIMESTAMP,
    line_count=BIGINT,
    key_faults=BIGINT,
    date_faults=BIGINT,
    measure_faults=BIGINT,
    faulty_lines=BIGINT,
    alert=BOOLEAN,
)


def fault_windows_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of line and fault counts per sliding window over `extracted_at`."""
    return warehouse.table("ops", "sales_fault_windows", _FAULT_WINDOWS_SCHEMA)


def stream_fault_windows(
    warehouse: Warehouse,
    feed_df: DataFrame,
    interval: str | None = None,
    alert_percent: int = 5,
) -> StreamingQuery:
    """Count faults per window and flag windows where over `alert_percent` of lines are faulty.

    The state and the table grow by only four rows a day, so each micro-batch overwrites the table.
    """
    conditions = _fault_conditions()
    flagged_df = feed_df.withColumns(conditions).withColumn(
        "faulty_lines", any_of(map(col, conditions))
    )
    window_counts_df = (
        flagged_df.groupBy(window("extracted_at", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(
            count("*").alias("line_count"),
            *(
                count_if(column).alias(column)
                for column in [*conditions, "faulty_lines"]
            ),
        )
        .withColumn("window_start", col("window.start"))
        .withColumn(
            "alert", col("faulty_lines") * 100 > col("line_count") * alert_percent
        )
        .drop("window")
    )
    write_batch = fault_windows_table(warehouse).full_refresh
    return start_stream(
        warehouse, "fault_windows", window_counts_df, write_batch, interval, "complete"
    )


def _fault_conditions() -> dict[str, Column]:
    amount, quantity, price = map(widened, ["sls_sales", "sls_quantity", "sls_price"])
    return {
        "key_faults": any_of(
            map(isnull, ["sls_ord_num", "sls_prd_key", "sls_cust_id"])
        ),
        "date_faults": any_of(int_to_date(column).isNull() for column in SALES_DATES),
        "measure_faults": ~is_true(
            (quantity > 0) & (price > 0) & (amount == quantity * price)
        ),
    }
