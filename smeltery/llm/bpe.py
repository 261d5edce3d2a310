"""Byte-level byte-pair encoding (BPE) and decoding based on merge ranks.

Merges are driven by a bucket queue with one bucket of positions per rank. A three-level bitmap
tracks the buckets in use, so finding the lowest rank takes three find-first-set operations, and a
merge costs the same in a million-byte pre-token as in a short word. Entries invalidated by an
adjacent merge are deleted lazily: they stay in the queue and are skipped when popped.
"""

import base64
from collections.abc import Mapping, Sequence
from functools import cached_property
from heapq import heappop, heappush
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.llm.frames import with_struct_fields
from smeltery.llm.pieces import ENCODING_SLICE_BYTES, SPLIT_PATTERN, PieceCache
from smeltery.llm.tasks import batch_udf, to_struct_array
from smeltery.llm.words import TextBatch, sizes_to_bounds, lists

_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
_NO_MERGE = -1
# Merge pre-tokens in batches of this size to bound the length of the linked list.
_PRE_TOKENS_PER_QUEUE = 4_096


class RankQueue:
    """Bucket queue of positions by rank. Buckets are heaps, as equal ranks merge left to right."""

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self._leaves = [0] * ((n_ranks >> 6) + 1)
        self._branches = [0] * ((n_ranks >> 12) + 1)
        self._root = 0

    def open(self, rank: int, positions: list[int]) -> None:
        """Create the bucket for a rank that has none. `positions` must be in ascending order."""
        self.buckets[rank] = positions
        self._leaves[rank >> 6] |= 1 << (rank & 63)
        self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._root |= 1 << (rank >> 12)

    def close(self, rank: int) -> None:
        """Remove the bucket for a rank."""
        del self.buckets[rank]
        self._leaves[rank >> 6] ^= 1 << (rank & 63)
        if not self._leaves[rank >> 6]:
            self._branches[rank >> 12] ^= 1 << (rank >> 6 & 63)
            if not self._branches[rank >> 12]:
                self._root ^= 1 << (rank >> 12)

    def lowest(self) -> int:
        """Return the lowest rank that has a bucket."""
        branch = _lowest_set_bit(self._root)
        leaf = branch << 6 | _lowest_set_bit(self._branches[branch])
        return leaf << 6 | _lowest_set_bit(self._leaves[leaf])


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.n_ranks = max(ranks.values()) + 1

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Each match of the split pattern is encoded separately."""
        return self._cache.encode(TextBatch.of(texts), self._encode_pieces)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        values = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(values, mask=(values < 0) | (values >= self.n_ranks))
        )
        if tokens.null_count:
            raise ValueError(
                f"{ids.flatten().filter(tokens.is_null())[0]} is not a token id"
            )
        batch = TextBatch.of(tokens)
        bounds = batch.bounds[
            sizes_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return TextBatch(batch.data, bounds).column().cast(pa.binary())

    def merge(self, pre_tokens: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge non-empty pre-tokens and return their token counts and flattened token ids.

        The pre-tokens share one queue and one doubly linked list of byte positions. A separator
        after each prevents merges across them. `pending` holds the rank for merging each token
        with the next.
        """
        data = b"\0".join(pre_tokens) + b"\0"
        separators = np.cumsum([len(pre_token) + 1 for pre_token in pre_tokens]) - 1
        octets = np.frombuffer(data, np.uint8)
        byte_ids = self._byte_ids[octets]
        pair_ranks = self._pair_ranks[octets, np.roll(octets, -1)]
        byte_ids[separators] = pair_ranks[separators] = pair_ranks[separators - 1] = (
            _NO_MERGE
        )

        queue = RankQueue(self.n_ranks)
        order = np.argsort(pair_ranks, kind="stable")
        initial_ranks, starts = np.unique(pair_ranks[order], return_index=True)
        for rank, positions in zip(
            initial_ranks[1:].tolist(), np.split(order, starts)[2:]
        ):
            queue.open(rank, positions.tolist())

        ids = byte_ids.tolist()
        pending = pair_ranks.tolist()
        next_pos = list(range(1, len(data) + 1))
        prev_pos = list(range(-1, len(data) - 1))
        buckets, get_rank = queue.buckets, self.ranks.get
        while buckets:
            rank = min_rank = queue.lowest()
            bucket = buckets[rank]
            while bucket and min_rank == rank:
                left = heappop(bucket)
                if pending[left] != rank:
                    continue
                right = next_pos[left]
                ids[left], ids[right], pending[right] = rank, _NO_MERGE, _NO_MERGE
                next_pos[left] = successor = next_pos[right]
                prev_pos[successor] = left
                for start, middle in (prev_pos[left], left), (left, successor):
                    if ids[start] == _NO_MERGE or ids[middle] == _NO_MERGE:
                        pending[start] = _NO_MERGE
                        continue
                    pending[start] = new_rank = get_rank(
                        data[start : next_pos[middle]], _NO_MERGE
                    )
                    if new_rank in buckets:
                        heappush(buckets[new_rank], start)
                    elif new_rank != _NO_MERGE:
                        queue.open(new_rank, [start])
                        min_rank = min(min_rank, new_rank)
            if not bucket:
                queue.close(rank)

        merged = np.array(ids, np.int32)
        token_starts = np.flatnonzero(merged != _NO_MERGE)
        return (
            np.diff(np.searchsorted(token_starts, separators), prepend=0),
            merged[token_starts],
        )

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        matches = [
            _PRE_TOKEN.findall(piece.decode(errors="surrogateescape"))
            for piece in pieces
        ]
        pre_tokens = [
            match.encode(errors="surrogateescape")
            for group in matches
            for match in group
        ]
        merged = [(np.zeros(0, np.int64), np.zeros(0, np.int32))] + [
            self.merge(pre_tokens[start : start + _PRE_TOKENS_PER_QUEUE])
            for start in range(0, len(pre_tokens), _PRE_TOKENS_PER_QUEUE)
        ]
        sizes, ids = map(np.concatenate, zip(*merged))
        return lists(
            sizes_to_bounds(sizes)[sizes_to_bounds([len(group) for group in matches])],
            ids,
        )

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache()

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([value])] for value in range(256)], np.int32)

    @cached_property
    def _pair_ranks(self) -> np.ndarray:
        table = np.full((256, 256), _NO_MERGE, np.int32)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                table[token[0], token[1]] = rank
        return table

    @cached_property
    def _tokens(self) -> pa.LargeBinaryArray:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(self.n_ranks)], pa.large_binary()
        )


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each row's full text, without a shuffle.

    Special tokens are not recognized and are encoded as ordinary text. Null or empty text yields
    no ids, and invalid UTF-8 is encoded as raw bytes. Duplicate rows get identical ids, empty input
    gives empty output, and an existing column named `ids_column` is replaced.
    """
    spark = docs.sparkSession
    codec_bc = spark.sparkContext.broadcast(BytePairCodec(codec.ranks))
    encode_udf = batch_udf(
        spark,
        lambda texts: codec_bc.value.encode(texts),
        "array<int>",
        ENCODING_SLICE_BYTES,
    )
    return docs.withColumn(ids_column, encode_udf(col(text_column)))


def decode_ids(
    df: DataFrame,
    codec: BytePairCodec,
    ids_column: str = "token_ids",
    bytes_column: str = "decoded",
) -> DataFrame:
    """Add a column with the bytes decoded from each row's token ids, which may end mid-character.

    A null or empty list yields empty bytes. A null or out-of-vocabulary id fails the job. An
    existing column named `bytes_column` is replaced.
    """
    spark = df.sparkSession
    codec_bc = spark.sparkContext.broadcast(BytePairCodec(codec.ranks))
    decode_udf = batch_udf(spark, lambda ids: codec_bc.value.decode(ids), "binary")
    return df.withColumn(bytes_column, decode_udf(col(ids_column)))


def round_trip(
    docs: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Encode and decode each text in a single UDF, adding `token_ids` and `decoded` columns.

    Chaining `encode_texts` and `decode_ids` is equivalent, but uses two Python workers per task.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(BytePairCodec(codec.ranks))

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = codec_bc.value.encode(texts)
        return to_struct_array(token_ids=ids, decoded=codec_bc.value.decode(ids))

    schema = "token_ids array<int>, decoded binary"
    round_trip_udf = batch_udf(
        docs.sparkSession, encode_and_decode, schema, ENCODING_SLICE_BYTES
    )
    return with_struct_fields(docs, round_trip_udf(col(text_column)))


def _lowest_set_bit(word: int) -> int:
    return (word & -word).bit_length() - 1
