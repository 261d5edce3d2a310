"""Keyed tables whose upsert cost scales with batch size and is nearly independent of table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, pmod, xxhash64

from smeltery.functions.logic import any_of
from smeltery.operators.skew import join_summary
from smeltery.schemas import INT
from smeltery.storage.scratch import materialize
from smeltery.storage.tables import StoredTable

_NUM_BUCKETS = 1 << 16
_MAX_RANGES = 64
# Compacted parts are named <last batch label><separator><number of batches>.
_BATCH_COUNT_SEPARATOR = "-spans-"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table where each batch appends its rows under an increasing label.

    Each label must sort after all earlier ones. `resolve` is applied on read and reduces any mix of
    old and new rows to the current ones. Every `max_parts` parts with the same batch count are
    compacted into one, so write amplification and the number of active parts are both logarithmic.

    Files are sorted by a hash of `key`, so lookups of a few keys can skip data using Parquet
    statistics.
    """

    table: StoredTable
    key: str
    resolve: Callable[[DataFrame], DataFrame]
    max_parts: int = 16

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.resolve(self.table.read(self._parts_in_use()))

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert one batch, skipping it if its label is already committed."""
        if not self.table.holds(label):
            # Compact before appending so this batch's label stays in the table to detect replays.
            self._merge_parts()
            self._bucketed.append_rows(
                self._with_bucket(df).sortWithinPartitions("bucket"), label
            )

    def rows_before(self, label: str, batch_df: DataFrame) -> DataFrame:
        """Return the unresolved rows from earlier batches that match the batch's non-null keys."""
        earlier_parts = [part for part in self._parts_in_use() if part != label]
        if not earlier_parts:
            return self.table.read([])
        keys_df = materialize(batch_df.select(self.key).dropna().distinct(), "keys")
        agg_exprs = collect_set("bucket"), F.min(self.key), F.max(self.key)
        buckets, min_key, max_key = self._with_bucket(keys_df).agg(*agg_exprs).first()
        if not buckets:
            return self.table.read([])
        pruned_df = self._bucketed.read(earlier_parts).where(
            col(self.key).between(min_key, max_key)
        )
        pruned_df = pruned_df.where(
            _bucket_range_filter(sorted(buckets)) | isnull("bucket")
        ).drop("bucket")
        return join_summary(pruned_df, keys_df, [self.key], "left_semi")

    @property
    def _bucketed(self) -> StoredTable:
        return self.table.with_bookkeeping(bucket=INT)

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", pmod(xxhash64(self.key), lit(_NUM_BUCKETS)).cast(INT)
        )

    def _parts_in_use(self) -> list[str]:
        """Return the active parts, oldest first, excluding those superseded by compaction."""
        active_parts: list[str] = []
        for part in self.table.parts():
            superseded_batches = (
                _batch_count(part) if _BATCH_COUNT_SEPARATOR in part else 0
            )
            while active_parts and superseded_batches > 0:
                superseded_batches -= _batch_count(active_parts.pop())
            active_parts.append(part)
        return active_parts

    def _merge_parts(self) -> None:
        parts = self._parts_in_use()
        batch_counts = [_batch_count(part) for part in parts]
        while (
            len(tail := batch_counts[-self.max_parts :]) == self.max_parts
            and len(set(tail)) == 1
        ):
            batch_counts[-self.max_parts :] = [sum(tail)]
        if len(batch_counts) < len(parts):
            merged_df = self._with_bucket(
                self.resolve(self.table.read(parts[len(batch_counts) - 1 :]))
            )
            repartitioned_df = merged_df.repartitionByRange(
                "bucket", F.hash(*merged_df.columns)
            )
            write = (
                self._bucketed.full_refresh
                if len(batch_counts) == 1
                else self._bucketed.append_rows
            )
            label = f"{parts[-1].partition(_BATCH_COUNT_SEPARATOR)[0]}{_BATCH_COUNT_SEPARATOR}{batch_counts[-1]:010d}"
            write(repartitioned_df.sortWithinPartitions("bucket"), label)


def _batch_count(part: str) -> int:
    return int(part.partition(_BATCH_COUNT_SEPARATOR)[2] or 1)


def _bucket_range_filter(buckets: Sequence[int]) -> Column:
    """Cover the sorted buckets with up to `_MAX_RANGES` range filters, split at the widest gaps."""
    gap_indices = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1] - buckets[i]
    )
    ranges = pairwise([0, *sorted(gap_indices[: _MAX_RANGES - 1]), len(buckets)])
    return any_of(
        col("bucket").between(buckets[start], buckets[end - 1]) for start, end in ranges
    )
