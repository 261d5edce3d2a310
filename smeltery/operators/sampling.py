"""Reproducible random sampling that depends on the data and a seed, not on the physical layout."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate
from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from smeltery.operators.skew import get_shuffle_partitions
from smeltery.schemas import BIGINT, INT, schema_of
from smeltery.session import create_literal_df

_MIN_BUCKETS = 4096


def sample_per_stratum(
    df: DataFrame, stratum_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to `sample_size` rows from each of a small number of strata.

    Adds sample_no, the 1-based draw order, and stratum_rows, the size of the stratum. Rows with a
    null stratum are excluded.

    Sorting by hash bucket and then by value gives each row a position in its stratum. One scan
    counts the rows per bucket, positions are sampled from those counts, and a second scan sorts
    only the selected buckets. The collected counts and sampled positions are bounded by the number
    of strata, not by the number of rows.
    """
    spark = df.sparkSession
    bucket_count = max(_MIN_BUCKETS, 2 * get_shuffle_partitions(spark))
    bucket = pmod(xxhash64(*df.columns), lit(bucket_count))
    bucketed_df = df.dropna(subset=stratum_col).withColumn("_bucket", bucket)
    bucket_keys = [stratum_col, "_bucket"]

    bucket_sizes = defaultdict(dict)
    for stratum, bucket_id, count in (
        bucketed_df.groupBy(*bucket_keys).count().collect()
    ):
        bucket_sizes[stratum][bucket_id] = count
    positions_df = create_literal_df(
        spark,
        [
            (stratum, *draw)
            for stratum in bucket_sizes
            for draw in _sample_positions(
                bucket_sizes[stratum], sample_size, f"{seed}/{stratum}"
            )
        ],
        schema_of(
            **{stratum_col: df.schema[stratum_col].dataType},
            _bucket=BIGINT,
            _offset=BIGINT,
            sample_no=INT,
            stratum_rows=BIGINT,
        ),
    )

    value_cols = [column for column in df.columns if column != stratum_col]
    duplicate_count = col("_copies")
    end_offset = col("_end")
    offset = col("_offset")
    return (
        bucketed_df.join(broadcast(positions_df), bucket_keys, "left_semi")
        .groupBy(*bucket_keys, *value_cols)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_end",
            F.sum(duplicate_count).over(
                Window.partitionBy(*bucket_keys).orderBy(*value_cols)
            ),
        )
        .join(broadcast(positions_df), bucket_keys)
        .where((end_offset - duplicate_count <= offset) & (offset < end_offset))
        .select(stratum_col, "sample_no", "stratum_rows", *value_cols)
    )


def _sample_positions(
    bucket_sizes: Mapping[int, int], sample_size: int, seed: str
) -> Iterator[tuple]:
    """Yield distinct random positions as (bucket, offset in bucket, sample number, total rows)."""
    buckets = sorted(bucket_sizes)
    *bucket_starts, total_rows = accumulate(
        (bucket_sizes[bucket] for bucket in buckets), initial=0
    )
    for sample_no, position in enumerate(
        Random(seed).sample(range(total_rows), min(sample_size, total_rows)), start=1
    ):
        index = bisect_right(bucket_starts, position) - 1
        yield buckets[index], position - bucket_starts[index], sample_no, total_rows
