"""Predict each customer's probability of a repeat purchase."""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    percentile,
    struct,
    when,
)

from smeltery.storage.scratch import materialize

log = logging.getLogger(__name__)

# Lookback windows for the order count features, as multiples of the horizon.
_RECENT_SPANS = (0.5, 1, 2)


def predict_repeat_purchase(
    order_lines: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Predict the probability that each prior customer orders within `horizon` of `cutoff`.

    The model is trained on a snapshot taken one horizon earlier, whose labels are known by the
    cutoff. If most of the history is less than one horizon old, the split is at the median order
    age instead: features come from the older half and labels from the newer half. Time features
    are scaled by the horizon, so the model transfers between horizon lengths.

    Order lines from the cutoff onward only populate bought_again, the label for evaluation.
    """
    visits = (
        order_lines.select("sls_cust_id", "sls_order_dt")
        .toDF("customer_id", "day")
        .distinct()
    )
    visits = materialize(visits.dropna(), "visits")
    training_horizon = min(horizon, _median_visit_age(visits, cutoff))
    periods = {
        "past": (cutoff - training_horizon, training_horizon),
        "now": (cutoff, horizon),
    }
    aggregates = [
        _snapshot_features(*params).alias(period) for period, params in periods.items()
    ]
    snapshots = materialize(visits.groupBy("customer_id").agg(*aggregates), "snapshots")
    training_df, scoring_df = (
        snapshots.select("customer_id", f"{period}.*")
        .where(col("order_days") > 0)
        .withColumn("features", array_to_vector(col("features")))
        for period in periods
    )
    scored_df = _with_probability(scoring_df, training_df)
    # Round because the last digits depend on the order in which partial sums are merged.
    probability = F.round("probability", 6).alias("probability")
    return scored_df.select("customer_id", "order_days", "bought_again", probability)


def _median_visit_age(visits: DataFrame, cutoff: date) -> timedelta:
    """Return the median visit age at `cutoff`. Unlike the maximum, it is robust to placeholder dates."""
    age_counts = (
        visits.groupBy(datediff(lit(cutoff), "day").alias("age"))
        .count()
        .where("age > 0")
    )
    (median,) = age_counts.agg(percentile("age", 0.5, col("count"))).first()
    return timedelta(int(median or 1))


def _snapshot_features(cutoff: date, horizon: timedelta) -> Column:
    """Aggregate a customer's order dates into features as of `cutoff` and a label for `horizon`."""
    age = datediff(lit(cutoff), "day")
    past_age = when(age > 0, age)
    features = [
        count(past_age),
        100 * F.min(past_age) / horizon.days,
        100 * F.max(past_age) / horizon.days,
        *(count_if(past_age <= lookback * horizon.days) for lookback in _RECENT_SPANS),
    ]
    return struct(
        count(past_age).alias("order_days"),
        array(*map(log1p, features)).alias("features"),
        bool_or(age.between(1 - horizon.days, 0)).alias("bought_again"),
    )


def _with_probability(scoring_df: DataFrame, training_df: DataFrame) -> DataFrame:
    num_examples, num_positives = training_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if num_positives in (0, num_examples):
        log.warning(
            "all %d earlier buyers did alike; everyone gets their smoothed rate",
            num_examples,
        )
        return scoring_df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    labelled_df = training_df.withColumn("label", col("bought_again").cast("int"))
    scored_df = (
        LogisticRegression(regParam=0.001, tol=1e-5)
        .fit(labelled_df)
        .transform(scoring_df)
    )
    return scored_df.withColumn("probability", vector_to_array(col("probability"))[1])
