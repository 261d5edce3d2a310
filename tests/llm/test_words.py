"""Tests for the vectorized array helpers, using plain Python as the reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from smeltery.llm.bloom import BloomFilter, may_contain
from smeltery.llm.tasks import slice_batch, iter_sorted_groups
from smeltery.llm.words import TextBatch
from tests.llm.corpus import split_words
from tests.support import to_multiset


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text("ab é\0\n", max_size=40), max_size=6))
def test_window_hashes_match_iff_words_match(texts):
    words = TextBatch.of(pa.array(["sliced off", *texts])[1:]).words()
    tokenized_texts = [split_words(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized_texts]
    expected = [pair for tokens in tokenized_texts for pair in zip(tokens, tokens[2:])]
    _, hashes = words.windows([0, 2])
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)] + [
        "a" + "\0" * n for n in range(20)
    ]
    assert len(set(TextBatch.of(pa.array(words)).words().hashes)) == len(words)


def test_slices_respect_byte_limit_and_groups_span_slices():
    batch = pa.record_batch(
        {"key": [None, None, 1, 1, 1, 2], "text": ["x" * 500, *"abcde"]}
    )
    slices = list(slice_batch(batch, 40))
    assert all(
        len(batch_slice) == 1 or batch_slice.nbytes <= 40 for batch_slice in slices
    )
    group_sizes = [
        (key, sum(map(len, batches)))
        for (key,), batches in iter_sorted_groups(slices, ["key"])
    ]
    assert group_sizes == [(None, 2), (1, 3), (2, 1)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).withColumn("hash", xxhash64("id"))
    bloom = BloomFilter.of(df.where("id < 1000"), col("hash"))
    candidates_df, unmatched_df = bloom.split(df, col("hash"))
    candidate_ids = {row_id for row_id, _ in to_multiset(candidates_df)}
    assert set(range(1000)) <= candidate_ids and len(candidate_ids) < 1400
    assert unmatched_df.count() == 20_000 - len(candidate_ids)
    hashes = df.toArrow()["hash"].to_numpy().view(np.uint64)
    assert set(np.flatnonzero(may_contain(bloom.to_array(), hashes))) == candidate_ids
