"""Stable surrogate keys for customers.

The gold views recompute surrogate keys on every read, so a new id shifts the keys of all larger
ids. Consumers that persist keys across loads need a stored key map instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from smeltery.operators.numbering import assign_surrogate_key
from smeltery.schemas import BIGINT, TIMESTAMP, schema_of
from smeltery.storage.warehouse import Warehouse

_KEY_MAP_SCHEMA = schema_of(cst_id=BIGINT, stable_key=BIGINT, first_seen_at=TIMESTAMP)


def assign_customer_keys(warehouse: Warehouse, records_df: DataFrame) -> DataFrame:
    """Assign the next surrogate keys to ids not in `silver.customer_keys` and return the full map.

    `records_df` is a full extract or a feed. Ids from a feed are assigned keys in arrival order.
    """
    table = warehouse.table("silver", "customer_keys", _KEY_MAP_SCHEMA)
    existing_keys_df = table.read()
    is_feed = "extracted_at" in records_df.columns
    arrival_time = col("extracted_at") if is_feed else lit(None).cast(TIMESTAMP)
    new_ids_df = (
        records_df.where(col("cst_id").isNotNull())
        .groupBy("cst_id")
        .agg(F.min(arrival_time).alias("first_seen_at"))
        .join(existing_keys_df, "cst_id", "left_anti")
    )
    max_key = existing_keys_df.agg(F.max("stable_key")).first()[0] or 0
    new_keys_df = assign_surrogate_key(
        new_ids_df, ["first_seen_at", "cst_id"], "stable_key", max_key + 1
    )
    table.append_rows(new_keys_df)
    return table.read()


def compute_key_drift(key_map_df: DataFrame) -> DataFrame:
    """Return each stable key with the `rebuilt_key` that renumbering all ids would assign."""
    rebuilt_df = assign_surrogate_key(key_map_df, ["cst_id"], "rebuilt_key")
    is_new = col("first_seen_at").isNotNull().alias("is_new")
    return rebuilt_df.select("cst_id", "stable_key", "rebuilt_key", is_new)
