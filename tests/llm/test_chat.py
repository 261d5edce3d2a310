"""Test chat formatting on synthetic conversations."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from smeltery.llm.chat import ChatTemplate, format_conversations
from smeltery.llm.digests import compute_conversation_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, to_multiset, create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()
ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from([*TEMPLATE.markers, *"\\<[\n", "/s>", "INST]", "s>"]), max_size=8
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([*TEMPLATE.roles, "", "[TEXT]"]), ADVERSARIAL_FRAGMENTS
        ),
        max_size=4,
    )
)
def test_text_and_role_cannot_inject_turns(fragments):
    turns = [(role, "".join(parts).encode()) for role, parts in fragments]
    rendered, _ = TEMPLATE.render(turns, ["assistant"], learn_end=False)
    assert TEMPLATE.parse(rendered) == turns


def test_only_control_strings_are_escaped():
    assert TEMPLATE.escape(rb"a\b <p> [x] </s> <\/s>") == rb"a\b <p> [x] <\/s> <\\/s>"


@pytest.mark.parametrize("learn_end", [False, True])
def test_token_ids_match_full_string_encoding_and_loss_mask_covers_answers(
    spark, tokenizer, learn_end
):
    answers = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", " padded  \n", "ends with <"]
    rows = [
        (n, turn, role, text)
        for n, text in enumerate(answers)
        for turn, role in [(3, "assistant"), (1, "user"), (2, "tool"), (5, "assistant")]
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, rows), "turns", "part", "formatted"
    )
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    reference_tokenizer.add_special_tokens(TEMPLATE.markers)

    examples = sorted(
        format_conversations(turns_df, tokenizer, learn_end=learn_end).collect()
    )
    for example, answer in zip(examples, answers, strict=True):
        assert example.token_ids == reference_tokenizer.encode(example.formatted).ids
        loss_token_ids = [
            token
            for token, in_loss in zip(example.token_ids, example.loss_mask, strict=True)
            if in_loss
        ]
        expected = (
            TEMPLATE.escape((answer or "").encode()).decode() + "</s>" * learn_end
        )
        assert (
            reference_tokenizer.decode(loss_token_ids, skip_special_tokens=False)
            == 2 * expected
        )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark, tokenizer):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, None, None, None),
    ]
    formatted_df = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), tokenizer
    ).select("conv_id", "formatted")
    expected = "<s>[ROLE][TEXT][/TEXT][INST]a[/INST][INST]a[/INST][INST]b[/INST]"
    assert_rows_equal(formatted_df, [(None, expected)])
    assert_rows_equal(
        compute_conversation_digests(
            format_conversations(create_df(spark, TURNS_SCHEMA, []), tokenizer)
        ),
        [],
    )


def test_oversized_conversation_is_split_without_data_loss(spark, rng, tokenizer):
    rows = [
        (
            rng.choice([None, 0, n]),
            n,
            rng.choice(["user", "assistant"]),
            random_text(rng, 20),
        )
        for n in range(600)
    ]
    turns_df = create_df(spark, TURNS_SCHEMA, rows)
    split_df = format_conversations(turns_df, tokenizer, max_part_bytes=2_000)
    parts = split_df.select("conv_id", "n_parts", "formatted").collect()
    assert max(len(part.formatted) for part in parts) < 2_500
    assert {part.conv_id for part in parts if part.n_parts > 10} == {None, 0}

    invariant_cols = [
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "loss_tokens",
    ]
    expected_df = compute_conversation_digests(
        format_conversations(turns_df, tokenizer)
    )
    assert_rows_equal(
        compute_conversation_digests(split_df).select(invariant_cols),
        to_multiset(expected_df.select(invariant_cols)),
    )
