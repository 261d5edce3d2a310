"""Test near-duplicate detection against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import neighbourhoods
from smeltery.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from smeltery.llm.sketches import SimilarityConfig, Tile, to_arrow_column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    split_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def test_components_match_brute_force_when_large_groups_are_tiled(spark, rng):
    base = random_text(rng, 150)
    boilerplate = random_text(rng, 80)
    long_text = random_text(rng, 30_000)
    texts = [
        replace_random_words(rng, base, rng.choice([1, 2, 3, 4, 6, 10]))
        for _ in range(120)
    ]
    texts += [replace_random_words(rng, text, 1) for text in texts[:40]]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(2, 40))}" for _ in range(80)
    ]
    chain = [random_text(rng, 200)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 4))
    texts += [
        *chain,
        *[chain[3].upper()] * 30,
        long_text,
        replace_random_words(rng, long_text, 500),
        long_text[:90_000],
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a b", "A\tB", "a b a b a", "b a b a"]
    rng.shuffle(texts)
    docs = documents(spark, list(enumerate(texts)))
    components_df = find_near_duplicates(docs, STRICT_SIMILARITY, block_weight=50_000)
    assert_rows_equal(components_df, brute_force_clusters(texts, STRICT_SIMILARITY))


def test_large_groups_of_near_duplicates_and_templated_texts_scale_linearly(
    spark, rng, monkeypatch
):
    base = random_text(rng, 300)
    template = random_text(rng, 100)
    tile_sizes = []
    original_compare_tiles = neighbourhoods._compare_tiles

    def spy_compare_tiles(tiled_df, **kwargs):
        tile_sizes.extend(
            size
            for *_, size in tiled_df.groupBy("hub", "row", "column").count().collect()
        )
        return original_compare_tiles(tiled_df, **kwargs)

    monkeypatch.setattr(neighbourhoods, "_compare_tiles", spy_compare_tiles)
    texts = [
        replace_random_words(rng, base, n_edits)
        for n_edits in [1] * 2_000 + [14] * 2_000
    ]
    texts += [f"{template} {random_text(rng, 30)}" for _ in range(2_000)]
    components_df = find_near_duplicates(documents(spark, list(enumerate(texts))))
    assert_rows_equal(
        components_df.select("component_id"),
        [(0 if n < 2_000 else n,) for n in range(6_000)],
    )
    assert max(tile_sizes) < 1_100 and sum(tile_sizes) < 3 * len(texts)


@pytest.mark.parametrize("size", [17, 170, 17_000])
def test_similarity_threshold_is_inclusive(size):
    words = [f"w{n}" for n in range(size * 20 // 17 + 1)]
    unigram_config = SimilarityConfig(shingle_words=1, percent=85)
    shingle_sets = unigram_config.shingle_sets(
        pa.array(" ".join(part) for part in (words[:size], words[:-1], words))
    )
    tile = Tile(
        unigram_config,
        to_arrow_column(shingle_sets),
        np.array([len(hashes) for hashes in shingle_sets]),
        exact=True,
    )
    assert tile.linked(0, np.array([1, 2])).tolist() == [1]


def test_similarity_estimate_uses_bottom_k_hashes_of_union(rng):
    base = random_text(rng, 2_000)
    shingle_sets = STRICT_SIMILARITY.shingle_sets(
        pa.array([replace_random_words(rng, base, 3 * n) for n in range(150)])
    )
    sketches = to_arrow_column(
        [hashes[: STRICT_SIMILARITY.sketch_size] for hashes in shingle_sets]
    )
    tile = Tile(
        STRICT_SIMILARITY,
        sketches,
        np.array([len(hashes) for hashes in shingle_sets]),
        exact=False,
    )

    def count_mismatches(other: np.ndarray) -> int:
        bottom_k = np.union1d(shingle_sets[0], other)[: STRICT_SIMILARITY.sketch_size]
        return np.isin(bottom_k, np.setxor1d(shingle_sets[0], other)).sum()

    expected = [
        n
        for n in range(1, 150)
        if count_mismatches(shingle_sets[n]) <= STRICT_SIMILARITY.max_mismatches
    ]
    assert tile.linked(0, np.arange(1, 150)).tolist() == expected
    assert 30 < len(expected) < 120


@pytest.fixture
def odd_rows(rng) -> list[tuple]:
    a, b, c = (random_text(rng, 30) for _ in range(3))
    return [
        (1, a),
        (1, a),
        (None, a),
        (2, a),
        (2, b),
        (None, c),
        (3, None),
        (3, None),
        (4, ""),
    ]


def test_null_and_duplicate_ids_have_well_defined_components(spark, odd_rows):
    components_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, odd_rows), "kept", "node", "class")
    )
    expected = [(1, 26, 1, True)] * 2 + [
        (None, 26, 1, False),
        (2, 26, 1, False),
        (2, 26, 2, True),
    ]
    assert_rows_equal(
        components_df,
        [*expected, (None, 26, None, True), *[(3, 0, 3, True)] * 2, (4, 0, 4, True)],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, odd_rows):
    docs = with_conflicting_columns(
        documents(spark, odd_rows), "_key", "text_hash", "_bloom_bits"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df,
        [(*row, *["extra"] * 4) for row in [odd_rows[0], *odd_rows[4:]]],
    )


def test_empty_input_has_no_components(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="larger sketch"):
        SimilarityConfig(percent=30, sketch_size=8)
