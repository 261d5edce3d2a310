"""Checksums and digests for comparing large results across runs or tools."""

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.llm.chat import ChatTemplate, extract_masked_texts
from smeltery.llm.tasks import batch_udf, map_batches, iter_sorted_groups
from smeltery.llm.words import flatten_list_column
from smeltery.operators.relational import union_all

_ROWS_PER_BATCH = 4_096


def ids_sha256(ids: Column) -> Column:
    """Return the SHA-256 of token ids formatted as space-separated decimal integers."""
    return sha2(array_join(ids.cast("array<string>"), " "), 256)


def ids_crc32(spark: SparkSession, ids: Column) -> Column:
    """Return the CRC-32 of token ids encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(column: pa.ListArray) -> pa.Array:
        bounds, values = flatten_list_column(column)
        uint32_ids = values.astype("<u4")
        return pa.array(
            [zlib.crc32(uint32_ids[start:end]) for start, end in pairwise(bounds)],
            pa.int64(),
        )

    return batch_udf(spark, compute_checksums, "long", 8 << 20)(ids)


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests and counts by parsing the output of `format_conversations`.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask. A digest must be computed
    sequentially, so all parts of a split conversation stream through one task, one at a time.
    """
    ddl = f"""
        conv_id {examples.schema["conv_id"].dataType.simpleString()}, n_turns long,
        turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
        n_tokens long, loss_tokens long
    """
    pruned = examples.drop("token_ids")
    multipart = pruned.where("n_parts > 1").repartition("conv_id")
    ordered_dfs = pruned.where("n_parts = 1"), multipart.sortWithinPartitions(
        "conv_id", "part"
    )
    digest_fn = partial(
        _digest_conversations, template, to_arrow_schema(StructType.fromDDL(ddl))
    )
    return union_all(map_batches(df, digest_fn, ddl) for df in ordered_dfs)


def _digest_conversations(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"conv_id": conv_id, **_digest_parts(template, parts)}
        for (conv_id,), parts in iter_sorted_groups(batches, ["conv_id"])
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _digest_parts(template: ChatTemplate, batches: Iterator[pa.RecordBatch]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens"], 0
    )
    for batch in batches:
        for string, ends, mask in zip(
            batch["formatted"], batch["token_ends"], batch["loss_mask"]
        ):
            formatted = string.as_buffer().to_pybytes()
            mask = mask.values.to_numpy(False)
            for role, text in template.parse(formatted):
                turns_hash.update(b"%s\n%s\n" % (role.encode(), text))
                totals["n_turns"] += 1
            for text in map(
                template.unescape,
                extract_masked_texts(formatted, ends.values.to_numpy(), mask),
            ):
                loss_hash.update(text)
                totals["loss_chars"] += len(text.decode(errors="replace"))
            totals["formatted_chars"] += len(formatted.decode(errors="replace"))
            totals["n_tokens"] += len(mask)
            totals["loss_tokens"] += int(mask.sum())
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
