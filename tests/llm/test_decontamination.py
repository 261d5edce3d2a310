"""Test spaced-seed matching against brute-force alignment, using synthetic benchmark items."""

import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from smeltery.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df


def benchmark(spark, texts: list[str | None]):
    return create_df(spark, "item_id bigint, text string", list(enumerate(texts)))


def reference_overlaps(text: str, item: str) -> list[tuple]:
    windows = [
        sliding_window_view(np.array(re.findall(r"\w+", source)), 13)
        for source in (text, item)
    ]
    starts, item_starts = np.nonzero(
        (windows[0][:, None] != windows[1]).sum(axis=2) <= 2
    )
    starts_by_shift = {
        shift: starts[starts - item_starts == shift]
        for shift in set(starts - item_starts)
    }
    return [
        (hits.min(), hits.min() - shift, hits.max() + 13 - hits.min())
        for shift, hits in starts_by_shift.items()
    ]


def test_finds_exactly_the_windows_with_at_most_two_mismatches(spark, rng):
    items = [random_text(rng, size) for size in (13, 20, 45, 150)] + ["ka lo " * 10]
    texts = [
        " ".join(
            "other" if pos in edit_positions else word
            for pos, word in enumerate(items[0].split())
        )
        for n_edits in (2, 3)
        for edit_positions in combinations(range(13), n_edits)
    ]
    for item in items * 12:
        edited_item = replace_random_words(
            rng, item.strip(), rng.randint(0, len(item.split()) // 3)
        )
        texts.append(
            f"{random_text(rng, rng.randint(0, 130))} {edited_item}, {random_text(rng, rng.randint(0, 30))}"
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in reference_overlaps(text, item)
    ]
    overlaps_df = find_overlaps(
        documents(spark, list(enumerate(texts))), benchmark(spark, items)
    )
    assert_rows_equal(overlaps_df.drop("text_hash"), expected)


def test_handles_edge_case_rows_and_short_items(spark, rng):
    item = " ".join(f"word{n}" for n in range(20))
    short_item = random_text(rng, 9)
    benchmark_df = benchmark(spark, [item, item, short_item, "one", None, ""])
    contaminated = [
        (1, item.upper().replace(" ", ",\n")),
        (None, f"{random_text(rng, 100_000)} {item}"),
    ] * 2
    clean = [
        (1, replace_random_words(rng, short_item, 1)),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ] * 2
    rows = [*contaminated, (2, f"so {short_item} so"), *clean]
    docs = with_conflicting_columns(
        documents(spark, rows), "contaminated", "item_id", "_listed_doc_id"
    )

    expected = [(doc_id, True, 2, 20) for doc_id, _ in contaminated] + [(2, True, 1, 9)]
    assert_rows_equal(
        flag_contaminated(docs, benchmark_df),
        expected + [(doc_id, False, 0, 0) for doc_id, _ in clean],
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df), [(*row, *["extra"] * 4) for row in clean]
    )


def test_matching_is_case_insensitive_for_non_ascii_text(spark):
    words = ["tüzé", "слово", "λόγος", "straße"]
    items = [" ".join(f"{n}{word}" for n in range(20)) for word in words]
    texts = [item.upper() for item in items]
    expected = [(n, True, 1, 20) for n in range(len(items))]
    for doc_texts, benchmark_texts in ((texts, items), (items, texts)):
        docs = documents(spark, list(enumerate(doc_texts)))
        assert_rows_equal(
            flag_contaminated(docs, benchmark(spark, benchmark_texts)), expected
        )


def test_detects_contamination_in_text_with_invalid_utf8(spark):
    item = " ".join(f"zé{n}" for n in range(20))
    # Synthetic input that is deliberately invalid UTF-8.
    raw_df = create_df(
        spark, "doc_id bigint, text binary", [(1, b"\xff\xc3 " + item.upper().encode())]
    )
    docs = raw_df.selectExpr("doc_id", "string(text) AS text")
    assert_rows_equal(
        flag_contaminated(docs, benchmark(spark, [item])), [(1, True, 1, 20)]
    )


def test_empty_inputs_have_no_overlaps(spark, rng):
    text = random_text(rng, 20)
    assert_rows_equal(
        flag_contaminated(documents(spark, []), benchmark(spark, [text])), []
    )
    assert_rows_equal(
        drop_contaminated(documents(spark, [(1, text)]), benchmark(spark, [])),
        [(1, text)],
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeeds(masks=("1111111",))
