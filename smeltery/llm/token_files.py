"""Store token ids as Parquet list columns that support selective reads.

A dataset is a directory of shards sorted by document id, within and across files. Row groups and
pages are kept small, so readers can use statistics and the page index to skip to the few pages that
hold a document or a range of token positions. Lengths and positions are separate columns and can
be read without scanning the token ids.

Token positions are relative to their shard. The `_shards` table, written last, stores each shard's
global offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from smeltery.llm.pieces import ENCODING_SLICE_BYTES
from smeltery.llm.tasks import map_batches
from smeltery.llm.tokenizing import TextTokenizer
from smeltery.llm.words import TextBatch, flatten_list_column, lists
from smeltery.operators.numbering import running_total

_SHARD_TABLE_PATH = "_shards/table"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout settings. Columns other than the token ids are always delta-encoded."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary widely, so the writer must check its buffer sizes frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    path: str,
    end_id: int | None = None,
    layout: TokenLayout = TokenLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text in full, append `end_id` if given, and write the dataset to `path`.

    The path must not already exist. A null text is treated as empty, so it contains only `end_id`.
    Null document ids sort first. Rows are not deduplicated; those with the same id are ordered by
    text hash. Empty input produces an empty dataset, and other input columns are dropped.
    """
    texts_df = docs.select(
        col(id_column).alias("doc_id"), col(text_column).alias("text")
    )
    # Sort before tokenizing, since texts are smaller than their token ids. The last partitioning
    # key spreads tied rows across partitions.
    sorted_df = (
        texts_df.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange("doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", spark_partition_id().alias("shard"), "text")
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            bounds, ids = flatten_list_column(
                tokenizer_bc.value.encode(TextBatch.of(batch["text"]))
            )
            if end_id is not None:
                bounds, ids = bounds + np.arange(len(bounds)), np.insert(
                    ids, bounds[1:], end_id
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "from_token": offset + bounds[:-1],
                    "to_token": offset + bounds[1:],
                    "n_tokens": np.diff(bounds),
                    "token_ids": lists(bounds, ids),
                }
            )
            offset += bounds[-1]

    schema = f"""
        doc_id {texts_df.schema["doc_id"].dataType.simpleString()}, shard int,
        from_token long, to_token long, n_tokens long, token_ids array<int>
    """
    encoded_df = map_batches(sorted_df, encode_shard, schema, ENCODING_SLICE_BYTES)
    encoded_df.write.options(**layout.writer_options()).parquet(path)

    written_df = docs.sparkSession.read.schema(encoded_df.schema).parquet(path)
    shard_sizes_df = written_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shards_df = running_total(shard_sizes_df, ["shard"], {"shard_end": col("size")})
    shard_start = (col("shard_end") - col("size")).alias("shard_start")
    shards_df.select("shard", shard_start, "shard_end").write.parquet(
        f"{path}/{_SHARD_TABLE_PATH}"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `token_ids`.

    Filters on `doc_id` are pushed down to row groups and pages, and unused columns are pruned.
    """
    return _read_documents(spark, path, lit(True))


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the documents that overlap token positions [`start`, `end`), trimmed to that range."""
    shard_start = col("shard_start")
    shard_end = col("shard_end")
    overlapping_shards_df = spark.read.parquet(f"{path}/{_SHARD_TABLE_PATH}").where(
        (shard_end > start) & (shard_start < end)
    )
    shard_info = struct("shard", shard_start)
    first, last = overlapping_shards_df.agg(
        F.min(shard_info), F.max(shard_info)
    ).first()
    if first is None or end <= start:
        return _read_documents(spark, path, lit(False))
    shard = col("shard")
    in_range = (
        shard.between(first.shard, last.shard)
        & ((shard > first.shard) | (col("to_token") > start - first.shard_start))
        & ((shard < last.shard) | (col("from_token") < end - last.shard_start))
    )
    slice_start = greatest("start", lit(start))
    length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
    ids = F.slice(
        "token_ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
    )
    trimmed_df = _read_documents(spark, path, in_range).select(
        "doc_id", slice_start, length, ids
    )
    return trimmed_df.toDF("doc_id", "start", "n_tokens", "token_ids")


def _read_documents(spark: SparkSession, path: str, predicate: Column) -> DataFrame:
    shards_df = broadcast(spark.read.parquet(f"{path}/{_SHARD_TABLE_PATH}"))
    tokens_df = spark.read.parquet(path).where(predicate).join(shards_df, "shard")
    start = col("shard_start") + col("from_token")
    return tokens_df.select("doc_id", start.alias("start"), "n_tokens", "token_ids")
