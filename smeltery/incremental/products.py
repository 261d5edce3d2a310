"""Apply the product feed to the stored product history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from smeltery.functions.dates import descending_timestamp_key
from smeltery.functions.logic import ColumnOrName
from smeltery.functions.rules import category_code, product_number
from smeltery.functions.text import match_key
from smeltery.operators.dedupe import dedupe_by_key
from smeltery.plans.silver import silver_products
from smeltery.schemas import PRODUCTS, TIMESTAMP
from smeltery.storage.scratch import materialize
from smeltery.storage.warehouse import Warehouse


def merge_product_versions(
    warehouse: Warehouse, feed: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Upsert new, backdated and corrected versions by `prd_id` and return the silver history.

    Version ordering depends on raw values that silver does not retain, such as the time of day, so
    the affected product histories are recomputed from bronze.
    """
    bronze = warehouse.bronze(PRODUCTS).with_bookkeeping(extracted_at=TIMESTAMP)
    silver = warehouse.silver(PRODUCTS)
    bronze_df = bronze.read()
    # Deduplicate against previously merged versions so an older feed cannot overwrite a newer one.
    existing_df = bronze_df.where(col("extracted_at").isNotNull())
    existing_df = existing_df.join(
        feed.select("prd_id").distinct(), "prd_id", "left_semi"
    )
    order_by = [descending_timestamp_key("extracted_at"), "prd_start_dt"]
    changes_df = materialize(
        dedupe_by_key(feed.unionByName(existing_df), ["prd_id"], order_by), "versions"
    )
    merged_bronze_df = bronze_df.join(changes_df, "prd_id", "left_anti").unionByName(
        changes_df
    )

    # If a version's product key changes, the history of its previous key is affected too.
    old_and_new_df = bronze_df.join(changes_df, "prd_id", "left_semi").unionByName(
        changes_df
    )
    bronze_hash = _product_history_hash(
        category_code("prd_key"), product_number("prd_key")
    )
    affected_hashes_df = materialize(
        old_and_new_df.select(bronze_hash.alias("touched")).distinct(), "histories"
    )
    affected_hash = col("touched")
    unaffected_df = silver.read().join(
        affected_hashes_df,
        _product_history_hash("cat_id", "prd_key") == affected_hash,
        "left_anti",
    )
    affected_df = merged_bronze_df.drop("extracted_at").join(
        affected_hashes_df, bronze_hash == affected_hash, "left_semi"
    )
    recomputed_df = silver_products(materialize(affected_df, "affected"), as_of)

    # Write silver first: while bronze is unchanged, a retry finds the same affected histories.
    silver.full_refresh(unaffected_df.unionByName(recomputed_df))
    bronze.full_refresh(merged_bronze_df)
    return silver.read()


def _product_history_hash(
    category_col: ColumnOrName, number_col: ColumnOrName
) -> Column:
    """Return a hash key shared by the bronze and silver rows of a product history.

    A hash collision only causes extra recomputation.
    """
    return xxhash64(match_key(category_col), match_key(number_col))
