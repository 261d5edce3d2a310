"""Detect customer ids that belong to the same person or account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from smeltery.functions.numbers import zero_if_null
from smeltery.functions.text import match_key, is_non_blank
from smeltery.operators.components import connected_components
from smeltery.operators.fuzzy import find_fuzzy_matches
from smeltery.operators.joins import Lookup, inner_join_sources
from smeltery.operators.skew import join_summary


def find_probable_duplicates(
    customers_df: DataFrame, demographics_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find pairs of silver customers with the same birthdate and last name and similar first names.

    A customer with multiple ERP birthdates can match on any of them. The earliest shared birthdate
    is returned.
    """
    birthdates_df = (
        demographics_df.select(match_key("cid").alias("cid"), "bdate")
        .dropna()
        .distinct()
    )
    named_df = customers_df.where(
        is_non_blank("cst_firstname") & is_non_blank("cst_lastname")
    )
    candidates_df = inner_join_sources(
        named_df, [Lookup(birthdates_df, "cst_key", "cid")]
    ).withColumns(
        {
            "first_name": match_key("cst_firstname"),
            "last_name": match_key("cst_lastname"),
        }
    )
    matches_df = find_fuzzy_matches(
        candidates_df, "cst_id", ["bdate", "last_name"], "first_name", max_edits
    )
    return matches_df.groupBy(
        col("id_a").alias("cst_id_a"), col("id_b").alias("cst_id_b")
    ).agg(F.min("bdate").alias("birthdate"), F.min("distance").alias("name_distance"))


def build_identity_clusters(raw_customers_df: DataFrame) -> DataFrame:
    """Cluster merged accounts, returning each customer id with its cluster's smallest id and size.

    An account merge appears as a later record with the other account's customer number. Silver
    keeps only the earliest record, so this function reads all raw records instead.
    """
    records_df = raw_customers_df.where(col("cst_id").isNotNull())
    keyed_df = records_df.where(is_non_blank("cst_key")).withColumn(
        "number", match_key("cst_key")
    )
    shared_keys_df = (
        keyed_df.groupBy("number")
        .agg(F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id"))
        .where("first_id < last_id")
    )
    components_df = connected_components(
        join_summary(keyed_df, shared_keys_df, ["number"]), "cst_id", "first_id"
    )
    cluster_map_df = components_df.toDF("cst_id", "cluster_id")
    clustered_df = (
        records_df.select("cst_id")
        .distinct()
        .join(cluster_map_df, "cst_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "cst_id"))
    )
    non_root_counts_df = cluster_map_df.groupBy("cluster_id").count()
    with_counts_df = join_summary(
        clustered_df, non_root_counts_df, ["cluster_id"], "left"
    )
    return with_counts_df.select(
        "cst_id", "cluster_id", (zero_if_null("count") + 1).alias("cluster_size")
    )
