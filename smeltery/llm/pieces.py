"""Pre-tokenization: split texts into pieces that a byte-level tokenizer encodes independently.

Natural text repeats a small number of pieces many times, so each distinct piece is encoded once and
the token ids of a whole batch are then gathered with vectorized array operations.
"""

import os
from collections.abc import Callable
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.words import (
    NOT_SPACE,
    TextBatch,
    Words,
    byte_class,
    flatten_list_column,
    lists,
)

# The pre-tokenization pattern of byte-level vocabularies. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encoding uses larger slices than usual, so that more pieces repeat within a slice.
ENCODING_SLICE_BYTES = 1 << 20
# Average cache capacity reserved per piece.
_BYTES_PER_PIECE = 16
_IDS_PER_PIECE = 6

_ALPHANUMERIC = byte_class((ascii_letters + digits).encode())
_PUNCTUATION = byte_class(punctuation.encode())
# In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
_DEFINITE_NON_SPACE = byte_class(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_into_pieces(texts: TextBatch) -> tuple[TextBatch, np.ndarray]:
    """Split texts into pieces, returning the pieces and each text's offsets into them.

    Texts are split only where two adjacent bytes guarantee that a `SPLIT_PATTERN` match ends and
    that earlier matches do not depend on what follows: before the last whitespace character ahead
    of a word, also after it unless it is a plain space, and between a letter or digit and
    punctuation. A piece may contain several matches.
    """
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_last_space = ~texts.where(NOT_SPACE)[:-1] & texts.where(_DEFINITE_NON_SPACE)[1:]
    inner_offsets = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(texts.data))]
    is_last_space[inner_offsets - 1] = False
    is_boundary[:-2] = is_last_space
    is_boundary[1:-1] |= is_last_space & (texts.octets[:-1] != ord(" "))
    is_boundary[1:-1] |= texts.where(_ALPHANUMERIC)[:-1] & texts.where(_PUNCTUATION)[1:]
    is_boundary[texts.bounds] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return TextBatch(texts.data, piece_offsets), np.searchsorted(
        piece_offsets, texts.bounds
    )


class PieceCache:
    """Fixed-size cache of token ids by piece, which is cleared when full.

    A hash table maps each piece to a candidate slot, and lookups compare the stored bytes. A hash
    collision therefore costs one extra encoding and never changes the result.
    """

    def __init__(self, max_pieces: int = 1 << 20):
        self._max_pieces = max_pieces
        self._start_afresh()

    def encode(
        self, texts: TextBatch, encode_pieces: Callable[[list[bytes]], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each text, passing only cache misses to `encode_pieces`."""
        pieces, text_offsets = split_into_pieces(texts)
        dict_encoded = pieces.column().dictionary_encode()
        distinct = TextBatch.of(dict_encoded.dictionary)
        piece_spans = Words(
            distinct,
            distinct.bounds[:-1],
            distinct.bounds[1:],
            np.arange(len(distinct) + 1),
        )
        buckets = (piece_spans.hashes % np.uint64(len(self._table))).view(np.int64)
        slots = self._table[buckets]
        is_cached = pc.equal(
            self._pieces.take(slots), dict_encoded.dictionary
        ).to_numpy(False)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)

        new_pieces = dict_encoded.dictionary.take(misses)
        new_ids = encode_pieces(new_pieces.to_pylist())
        positions = np.empty(len(distinct), np.int32)
        positions[np.concatenate([hits, misses])] = np.arange(len(distinct))
        ids = pa.concat_arrays([self._ids.take(slots[hits]), new_ids])
        ids = ids.take(positions[dict_encoded.indices.to_numpy()])
        self._remember(buckets[misses], TextBatch.of(new_pieces), new_ids)
        return lists(ids.offsets.to_numpy()[text_offsets], ids.values)

    def _start_afresh(self) -> None:
        """Reset the cache. Slot 0 holds the empty piece, and all unused buckets point to it."""
        self._count = 1
        self._table = np.zeros(4 * self._max_pieces, np.int32)
        self._byte_bounds, self._id_bounds = np.zeros(
            (2, self._max_pieces + 1), np.int32
        )
        self._bytes = np.empty(_BYTES_PER_PIECE * self._max_pieces, np.uint8)
        self._values = np.empty(_IDS_PER_PIECE * self._max_pieces, np.int32)

    def _remember(
        self, buckets: np.ndarray, pieces: TextBatch, ids: pa.ListArray
    ) -> None:
        start = self._count
        end = self._count + len(pieces)
        for offsets, buffer, (new_offsets, values) in [
            (self._byte_bounds, self._bytes, (pieces.bounds, pieces.octets)),
            (self._id_bounds, self._values, flatten_list_column(ids)),
        ]:
            if end > self._max_pieces or int(offsets[start]) + len(values) > len(
                buffer
            ):
                return self._start_afresh()
            offsets[start : end + 1] = offsets[start] + new_offsets
            buffer[offsets[start] : offsets[end]] = values
        self._table[buckets], self._count = np.arange(start, end), end

    @property
    def _pieces(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._byte_bounds), pa.py_buffer(self._bytes)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers)

    @property
    def _ids(self) -> pa.ListArray:
        return lists(self._id_bounds[: self._count + 1], self._values)
