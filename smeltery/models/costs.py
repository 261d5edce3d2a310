"""Impute missing product costs with a regression estimate instead of zero."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    split,
    trim,
    upper,
    xxhash64,
    year,
)

from smeltery.functions.rules import category_code
from smeltery.functions.text import match_key
from smeltery.operators.relational import union_all
from smeltery.session import run_in_parallel
from smeltery.storage.scratch import materialize

# Hash buckets per distinct feature token, chosen to keep collisions rare.
_BUCKETS_PER_FEATURE = 32
_MAX_HASH_BUCKETS = 1 << 22
# The range of positive costs the source can hold.
_LOWEST_COST, _HIGHEST_COST = 1.0, 2.0**31


def impute_product_cost(raw_products: DataFrame, num_folds: int = 5) -> DataFrame:
    """Return every raw product version with its source cost, if any, and an estimated_cost.

    Fits a ridge regression on log cost, using the words of the name, the category, the product line
    and the start year as features. Predictions are out-of-fold, with folds grouped by product, so
    a product's own costs never leak into its estimate and the known costs can be used to evaluate
    the model.
    """
    versions = raw_products.select(
        "prd_id",
        "prd_key",
        "prd_cost",
        pmod(xxhash64(match_key("prd_key")), lit(num_folds)).alias("fold"),
        log("prd_cost").alias("label"),
        _feature_tokens().alias("traits"),
    )
    versions = materialize(versions, "traits")
    hasher = _build_feature_hasher(versions)
    # Collapse versions with identical features into one weighted example. Averaging as decimal
    # makes the result independent of row order.
    grouped = versions.dropna(subset="label").groupBy("fold", "traits")
    mean_label = avg(col("label").cast("decimal(18, 14)")).cast("double")
    examples = grouped.agg(mean_label.alias("label"), count("*").alias("weight"))
    examples = materialize(
        hasher.transform(examples.sortWithinPartitions("fold", "traits")), "costs"
    )
    labelled_counts = dict(examples.groupBy("fold").sum("weight").collect())

    def score_fold(fold: int) -> DataFrame:
        holdout_df = hasher.transform(versions.where(col("fold") == fold))
        training_count = sum(labelled_counts.values()) - labelled_counts.get(fold, 0)
        if not training_count:
            return holdout_df.withColumn("prediction", lit(0.0))
        ridge = LinearRegression(
            solver="l-bfgs",
            maxIter=50,
            regParam=0.5 / training_count,
            standardization=False,
            weightCol="weight",
        )
        return ridge.fit(examples.where(col("fold") != fold)).transform(holdout_df)

    estimate = least(greatest(exp("prediction"), lit(_LOWEST_COST)), lit(_HIGHEST_COST))
    scored_df = union_all(
        run_in_parallel(raw_products.sparkSession, score_fold, range(num_folds))
    )
    return scored_df.select(
        "prd_id", "prd_key", "prd_cost", estimate.alias("estimated_cost")
    )


def _build_feature_hasher(versions: DataFrame) -> HashingTF:
    tokens = versions.select(explode("traits").alias("trait"))
    (vocab_size,) = tokens.agg(approx_count_distinct("trait")).first()
    num_buckets = min(
        1 << (_BUCKETS_PER_FEATURE * vocab_size).bit_length(), _MAX_HASH_BUCKETS
    )
    return HashingTF(inputCol="traits", outputCol="features", numFeatures=num_buckets)


def _feature_tokens() -> Column:
    """Return the name's distinct upper-cased words, plus a lower-case-prefixed tag per attribute."""
    attributes = {
        "category": match_key(category_code("prd_key")),
        "line": upper(trim("prd_line")),
        "year": year("prd_start_dt"),
    }
    tags = [concat_ws("=", lit(name), value) for name, value in attributes.items()]
    words = array_remove(split(upper(coalesce("prd_nm", lit(""))), r"\s+"), "")
    return array_union(array(*tags), words)
