"""Test byte-pair encoding against tiktoken, the tokenizers library and a naive reference."""

import sys
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.bpe import (
    BytePairCodec,
    RankQueue,
    decode_ids,
    encode_texts,
    round_trip,
)
from smeltery.llm.pieces import PieceCache, resolve_tokenizer_path
from smeltery.llm.tokenizing import TextTokenizer
from smeltery.llm.words import TextBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000a1.'é€«語😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5
)


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(TRICKY_TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(
    codec, encoding, tokenizer, texts
):
    column = pa.array(texts, pa.string())
    expected = [*map(encoding.encode_ordinary, texts)]
    assert codec.encode(column).to_pylist() == expected
    assert tokenizer.encode(TextBatch.of(column)).to_pylist() == expected
    assert codec.decode(codec.encode(column)).to_pylist() == [
        text.encode() for text in texts
    ]


def test_assigned_unicode_characters_split_like_tiktoken(codec, encoding):
    characters = (
        chr(code) for code in range(sys.maxunicode) if code < 0x3400 or code % 37 == 0
    )
    text = "".join(
        f"{c}'s  {c}" for c in characters if unicodedata.category(c) not in ("Cn", "Cs")
    )
    assert codec.encode(pa.array([text])).to_pylist() == [
        encoding.encode_ordinary(text)
    ]


def test_merges_follow_rank_order_when_longer_tokens_rank_lower(rng):
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(60)})
    tokens = [bytes([value]) for value in range(256)] + rng.sample(tokens, len(tokens))
    ranks = {token: 300 * index for index, token in enumerate(tokens)}

    def reference_encode(word: bytes) -> list[int]:
        parts = [bytes([value]) for value in word]
        while pairs := [
            (ranks[a + b], n)
            for n, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            _, pos = min(pairs)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [ranks[part] for part in parts]

    words = [bytes(rng.choices(b"ab", k=rng.randint(1, 60))) for _ in range(200)]
    assert BytePairCodec(ranks).encode(pa.array(words)).to_pylist() == [
        *map(reference_encode, words)
    ]


def test_rank_queue_returns_ranks_in_order_across_levels(rng):
    ranks = rng.sample(range(300_000), 2_000)
    queue = RankQueue(300_000)
    for rank in ranks:
        queue.open(rank, [0])
    for rank in sorted(ranks):
        assert queue.lowest() == rank
        queue.close(rank)


def test_cache_overflow_and_collisions_do_not_change_token_ids(rng, encoding):
    def encode_pieces(pieces: list[bytes]) -> pa.ListArray:
        return pa.array(
            [encoding.encode_ordinary(piece.decode()) for piece in pieces],
            pa.list_(pa.int32()),
        )

    cache = PieceCache(max_pieces=64)
    for text in [random_text(rng, rng.randint(0, 90)) for _ in range(100)] + [
        "y" * 5_000,
        "ka lo",
    ] * 2:
        ids = cache.encode(TextBatch.of(pa.array([text])), encode_pieces)
        assert ids.to_pylist() == [encoding.encode_ordinary(text)]


def test_non_byte_level_tokenizers_encode_full_texts():
    word_tokenizer = TextTokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    texts = ["Hello,  WORLD's end", ""]
    expected = [
        word_tokenizer.library.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert not word_tokenizer.is_byte_level
    assert word_tokenizer.encode(TextBatch.of(pa.array(texts))).to_pylist() == expected


def test_round_trip_preserves_edge_cases_and_large_pre_token(
    spark, rng, codec, encoding
):
    texts = [
        *EDGE_CASE_TEXTS,
        "again",
        "again",
        "".join(rng.choices("acgt", k=300_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    decoded_df = decode_ids(encode_texts(docs, codec), codec)
    expected = [
        (encoding.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert [(row.token_ids, row.decoded) for row in decoded_df.collect()] == expected
    assert round_trip(docs, codec).collect() == decoded_df.collect()
    assert "Exchange" not in get_final_plan(decoded_df)
    assert_rows_equal(decode_ids(encode_texts(documents(spark, []), codec), codec), [])


def test_codec_accepts_invalid_utf8_and_rejects_invalid_token_ids(codec):
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_utf8 = [b"caf\xc3 \xff\xfe end"]
    assert (
        codec.decode(codec.encode(pa.array(invalid_utf8))).to_pylist() == invalid_utf8
    )
    assert codec.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"",
    ]
    for invalid_id in (-1, 50_256, None):
        with pytest.raises(ValueError, match="not a token id"):
            codec.decode(pa.array([[5, invalid_id]], pa.list_(pa.int32())))
