"""Vectorized tokenization and word hashing, directly on the UTF-8 buffer of a batch of texts."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from string import ascii_letters, digits
from typing import Self

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a 256-entry membership lookup table for use with `TextBatch.where`."""
    members = set(byte_values)
    return bytes(value in members for value in range(256))


NOT_SPACE = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))
# All non-ASCII bytes are treated as letters.
LETTERS_AND_DIGITS = byte_class(
    [*(ascii_letters + digits).encode(), *range(0x80, 0x100)]
)
UTF8_CONTINUATION_BYTES = byte_class(range(0x80, 0xC0))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from segment bounds and flat values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_column(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds and flat values of a numeric list column, treating null lists as empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return sizes_to_bounds(sizes), column.flatten().to_numpy()


@dataclass(frozen=True)
class TextBatch:
    """Texts stored in one contiguous buffer: text `n` is `data[bounds[n]:bounds[n + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(data[bounds[0] : bounds[-1]]) if data else b"", bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def octets(self) -> np.ndarray:
        """The buffer as a uint8 array."""
        return np.frombuffer(self.data, np.uint8)

    def column(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> Self:
        """Return a new batch with A-Z lowercased."""
        return type(self)(self.data.lower(), self.bounds)

    def where(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def count(self, lookup_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a `byte_class`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.where(lookup_table)), self.bounds)
        )

    def words(self, lookup_table: bytes = NOT_SPACE) -> "Words":
        """Tokenize each text into maximal runs of bytes that belong to a `byte_class`."""
        in_word = self.where(lookup_table)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Words as byte ranges in `texts`. Text `n` has words `bounds[n]` up to `bounds[n + 1]`."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return bounds_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, deterministic across batches and machines."""
        padded = self.texts.data + bytes(8)
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        hashes = mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        if len(long_words):
            n_blocks = (sizes[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_blocks)
            offset = 8 * concat_ranges(np.ones_like(long_words), n_blocks)
            blocks = uint64_view[self.starts[word_idx] + offset]
            blocks &= _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
            block_hashes = mix64(
                mix64(blocks) + offset.view(np.uint64) * _HASH_MULTIPLIER
            )
            hashes[long_words] += np.add.reduceat(
                block_hashes, sizes_to_bounds(n_blocks)[:-1]
            )
        return mix64(hashes + sizes.view(np.uint64) * _HASH_MULTIPLIER)

    def windows(self, offsets: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Hash sliding windows over each text, given ascending word offsets that start at 0.

        Returns the index of the first word of each window that fits within one text, and a hash of
        the words at its offsets. `range(n)` gives n-word shingles.
        """
        offsets = list(offsets)
        n_windows = max(len(self.starts) - offsets[-1], 0)
        window_hashes = np.zeros(n_windows, np.uint64)
        for offset in offsets:
            window_hashes *= _HASH_MULTIPLIER
            window_hashes += self.hashes[offset : offset + n_windows]
        window_starts = np.flatnonzero(
            self.owners[:n_windows] == self.owners[offsets[-1] :]
        )
        return window_starts, mix64(window_hashes[window_starts])
