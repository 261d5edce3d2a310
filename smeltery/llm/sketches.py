"""Shingle sets, bottom-k sketches and Jaccard similarity comparisons within a single task."""

from dataclasses import dataclass
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from smeltery.llm.tasks import to_struct_array
from smeltery.llm.words import (
    TextBatch,
    sizes_to_bounds,
    flatten_list_column,
    lists,
    concat_ranges,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch size for near-duplicate detection.

    Each text is represented by its distinct shingles of `shingle_words` words, as 64-bit hashes.
    Words are split on ASCII whitespace, with A-Z lowercased. A shorter text yields one shingle, and
    a text without words yields none. Two sets match if their Jaccard similarity is at least
    `percent` percent. The sketches' false negative rate is at most `miss_probability`, and far
    lower for pairs that are not right at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_probability: float = 1e-7

    def __post_init__(self):
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} is out of range")
        if self.max_mismatches >= self.sketch_size:
            raise ValueError(f"{self} needs a larger sketch")

    @cached_property
    def max_mismatches(self) -> int:
        """Maximum number of hashes in the union's sketch that may be in only one matching set."""
        size = self.sketch_size
        p_mismatch = 1 - self.percent / 100
        tail_prob = 0.0
        for count in range(size, 0, -1):
            tail_prob += (
                comb(size, count)
                * p_mismatch**count
                * (1 - p_mismatch) ** (size - count)
            )
            if tail_prob > self.miss_probability:
                return count
        return 0

    def allows(self, intersection: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Check intersection sizes against the Jaccard threshold using exact integer arithmetic."""
        return 100 * intersection >= self.percent * (summed_sizes - intersection)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order. The sketch is a prefix."""
        words = TextBatch.of(texts).lower().words()
        window_starts, hashes = words.windows(range(self.shingle_words))
        bounds = np.searchsorted(window_starts, words.bounds)
        sets = []
        for i, n_words in enumerate(words.counts):
            shingles = hashes[bounds[i] : bounds[i + 1]]
            if 0 < n_words < self.shingle_words:
                word_hashes = words.hashes[words.bounds[i] :][:n_words]
                shingles = np.array([xxhash.xxh3_64_intdigest(word_hashes)], np.uint64)
            ordered = np.sort(shingles.view(np.int64))
            sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
        return sets

    def shingle_column(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's shingle set as an Arrow list column."""
        return to_arrow_column(self.shingle_sets(texts))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit fingerprint and bottom-k hashes of each text's shingle set."""
        sets = self.shingle_sets(texts)
        return to_struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets], np.int64),
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            hashes=to_arrow_column([shingles[: self.sketch_size] for shingles in sets]),
        )


def to_arrow_column(sets: list[np.ndarray]) -> pa.ListArray:
    """Convert sets of hashes to an Arrow list column."""
    bounds = sizes_to_bounds([len(shingles) for shingles in sets])
    return lists(bounds, np.concatenate([np.zeros(0, np.int64), *sets]))


class Tile:
    """A bounded block of non-empty shingle sets that supports one-to-many comparisons.

    If `exact` is true, `hashes` holds the full sets. Otherwise it holds only sketches, and
    comparisons rely on the sketch estimate without exact verification.
    """

    def __init__(
        self,
        similarity: SimilarityConfig,
        hashes: pa.ListArray,
        sizes: np.ndarray,
        exact: bool,
    ):
        self._similarity = similarity
        self._sizes = sizes
        self._exact = exact
        self._bounds, values = flatten_list_column(hashes)
        # Replace hashes with their dense ranks in the tile. One extra rank pads short sketches.
        _, self._ranks, hash_counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        self._marks = np.zeros(len(hash_counts) + 1, np.int16)
        self._retained = np.minimum(sizes, similarity.sketch_size)
        self._sketches = np.full((len(sizes), similarity.sketch_size), len(hash_counts))
        is_filled = np.arange(similarity.sketch_size) < self._retained[:, None]
        self._sketches[is_filled] = self._ranks[
            concat_ranges(self._bounds[:-1], self._retained)
        ]
        self._shareable = sizes
        if exact:
            is_shared = hash_counts[self._ranks] > 1
            self._shareable = np.add.reduceat(
                is_shared, self._bounds[:-1], dtype=np.int64
            )

    def linked(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the size filter, sketch estimate and any exact check."""
        max_overlap = np.minimum(self._shareable[query], self._shareable[candidates])
        candidates = candidates[
            self._similarity.allows(
                max_overlap, self._sizes[query] + self._sizes[candidates]
            )
        ]
        if len(candidates):
            candidates = candidates[
                self._mismatches(query, candidates)
                <= self._tolerated(query, candidates)
            ]
        if len(candidates) and self._exact:
            summed_sizes = self._sizes[query] + self._sizes[candidates]
            candidates = candidates[
                self._similarity.allows(
                    self._intersections(query, candidates), summed_sizes
                )
            ]
        return candidates

    def _mismatches(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Count the hashes in each pair's union sketch that occur in only one of the two sets."""
        k = self._similarity.sketch_size
        query_sketch = self._sketches[query, : self._retained[query]]
        self._marks[query_sketch] = np.arange(1, len(query_sketch) + 1)
        query_positions = self._marks[self._sketches[candidates]]
        self._marks[query_sketch] = 0
        is_shared = query_positions > 0
        overlap = np.cumsum(is_shared, axis=1, dtype=np.int16)
        union_positions = (
            query_positions + np.arange(1, k + 1, dtype=np.int16) - overlap
        )
        union_sizes = np.minimum(
            len(query_sketch) + self._retained[candidates] - overlap[:, -1], k
        )
        return union_sizes - np.count_nonzero(
            is_shared & (union_positions <= k), axis=1
        )

    def _tolerated(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return each pair's mismatch limit. For small sets it is below the sampling error bound."""
        percent = self._similarity.percent
        summed_sizes = self._sizes[query] + self._sizes[candidates]
        max_symmetric_diff = summed_sizes * (100 - percent) // (100 + percent)
        return np.minimum(max_symmetric_diff, self._similarity.max_mismatches)

    def _intersections(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_ranks = self._ranks[self._bounds[query] : self._bounds[query + 1]]
        sizes = self._sizes[candidates]
        self._marks[query_ranks] = 1
        is_shared = self._marks[
            self._ranks[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._marks[query_ranks] = 0
        return np.add.reduceat(is_shared, sizes_to_bounds(sizes)[:-1], dtype=np.int64)
