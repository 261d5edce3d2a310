"""RFM (recency, frequency, monetary) customer segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from smeltery.functions.numbers import total
from smeltery.storage.scratch import materialize

_RFM_COLUMNS = ("recency_days", "order_days", "total_amount")


def segment_customers(
    order_lines: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM metrics for orders before `as_of`, with a k-means segment.

    The metrics are log-transformed and standardized so that a few high spenders do not dominate
    the clustering. Segments are numbered in ascending order of spending.
    """
    rfm_df = materialize(
        order_lines.where(
            F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") < as_of)
        )
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            datediff(lit(as_of), F.max("sls_order_dt")).alias("recency_days"),
            count_distinct("sls_order_dt").alias("order_days"),
            total("sls_sales").alias("total_amount"),
        ),
        "buyers",
    )
    log_cols = [log1p(greatest(metric, lit(0))) for metric in _RFM_COLUMNS]
    stats = rfm_df.agg(*(array(avg(col), stddev_pop(col)) for col in log_cols)).first()
    if any(mean is None for mean, _ in stats):
        return rfm_df.withColumn("segment", lit(0))
    z_scores = [
        (col - mean) / (std or 1)
        for col, (mean, std) in zip(log_cols, stats, strict=True)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(array(*z_scores)))

    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (
        array_position(lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *rfm_df.columns, segment.alias("segment")
    )
