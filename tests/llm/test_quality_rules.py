"""Test text metrics against a pure-Python reference, plus rule ordering and short-circuiting."""

from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.quality_rules import (
    DEFAULT_RULES,
    TextMetrics,
    Rule,
    apply_rules,
    drop_rejected_documents,
    profile_rules,
    run_cascade,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan

FRAGMENTS = [
    "a ",
    "a a a a ",
    "a b a b a b ",
    "É#",
    "B|",
    "\n",
    "\r\n",
    " \n",
    "\u00a0",
    "😀\n",
]


def compute_reference_metrics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    characters = "".join(words)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": len(characters),
        "n_symbols": sum(character in "#*$%&|<>" for character in characters),
        "n_capitals": sum("A" <= character <= "Z" for character in characters),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def make_low_quality_texts(rng) -> dict[str, str]:
    """Map each rule name to a synthetic text that violates only that rule."""
    return {
        "too_few_words": random_text(rng, 19),
        "repeated_passages": f"{random_text(rng, 15)} " * 2,
        "symbols": random_text(rng, 40).replace(" ", " | "),
        "capitals": random_text(rng, 40).upper(),
        "word_length": " ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 25)),
        "repeated_lines": random_text(rng, 200) + "\nmenu" * 12,
    }


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_metrics_match_reference(texts):
    actual = run_cascade(
        [], TextMetrics.NAMES, pa.array(texts, pa.string())
    ).to_pylist()
    assert actual == [
        compute_reference_metrics(text) | {"kept": True, "rejected_by": None}
        for text in texts
    ]


def test_cascade_short_circuits_and_verdicts_are_order_independent(rng):
    texts = pa.array(
        [*make_low_quality_texts(rng).values(), random_text(rng, 20), None]
    )
    batch_sizes = []
    spy_rule = Rule(
        "witness",
        lambda metrics: batch_sizes.append(len(metrics.texts)) or metrics.n_words < 0,
    )
    run_cascade(
        [spy_rule, DEFAULT_RULES[0], spy_rule, *DEFAULT_RULES, spy_rule], [], texts
    )
    assert batch_sizes == [8, 6, 1]
    for rules in list(permutations(DEFAULT_RULES))[::29]:
        assert run_cascade(rules, [], texts).field("kept").to_pylist() == [
            False
        ] * 6 + [True, False]


def test_rules_are_ordered_by_rejections_per_second(spark, rng):
    def slow_predicate(metrics):
        np.sort(np.random.default_rng(0).random(3_000_000))
        return metrics.n_words < 100

    rules = [
        Rule("slow", slow_predicate),
        Rule("rare", lambda m: m.n_words < 1),
        Rule("best", lambda m: m.n_words < 90),
    ]
    docs = documents(spark, [(n, random_text(rng, n % 100)) for n in range(1_000)])
    top_profile, *_ = profile_rules(docs, rules, sample_rows=200)
    assert top_profile.rule.name == "best" and 120 < top_profile.seen < 280
    assert 0.8 < top_profile.rejected / top_profile.seen < 0.98


def test_drops_low_quality_and_edge_case_rows_and_keeps_valid_text(spark, rng):
    valid_rows = [(1, random_text(rng, 20)), (None, random_text(rng, 100_000))] * 2
    rule_by_text = {text: name for name, text in make_low_quality_texts(rng).items()}
    docs = documents(
        spark,
        valid_rows
        + [(2, text) for text in rule_by_text]
        + [(3, text) for text in EDGE_CASE_TEXTS],
    )
    docs = with_conflicting_columns(docs, "KEPT", "n_words", "_fields")

    result_df = apply_rules(docs, report=["n_words"])
    assert_rows_equal(
        result_df.where("doc_id = 2").select("text", "rejected_by"),
        list(rule_by_text.items()),
    )
    assert_rows_equal(
        result_df.where("kept").select("n_words", "_fields"),
        [(20, "extra"), (100_000, "extra")] * 2,
    )
    assert get_final_plan(result_df.where("kept")).count("ArrowEvalPython") == 1
    assert_rows_equal(
        drop_rejected_documents(docs), [(*row, *["extra"] * 4) for row in valid_rows]
    )
    assert_rows_equal(apply_rules(documents(spark, [])), [])
