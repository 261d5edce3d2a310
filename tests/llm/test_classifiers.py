"""Test the quality and toxicity models on held-out texts. All texts and labels are synthetic."""

import numpy as np
import pytest

from smeltery.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    grade_documents,
)
from smeltery.llm.toxicity import fit_toxicity_model, score_toxicity
from smeltery.llm.training import sample_labelled_documents, minimize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_multiset, create_df

QUALITY_GRADES = [1, 2, 3, 4, 5]
TOXIC_WORDS = ["grobnik", "fuzzlewit", "snarfer", "snarfing", "snarfed"]


def labels(spark, label_col: str, rows):
    return create_df(spark, f"doc_id bigint, {label_col} int", list(rows))


def make_graded_text(rng, grade: int) -> str:
    words = random_text(rng, rng.randint(150, 300)).split()
    return " ".join(
        f"{word}!!" if rng.random() < (5 - grade) / 5 else word for word in words
    )


def test_quality_model_predicts_held_out_ordinal_grades(spark, rng):
    true_grades = [QUALITY_GRADES[n % 5] for n in range(600)]
    texts = [make_graded_text(rng, grade) for grade in true_grades]
    texts += [random_text(rng, 100_000), texts[0], *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "kept", "label", "_fields"
    )
    model = fit_quality_model(
        docs, labels(spark, "grade", enumerate(true_grades[:400]))
    )
    assert model.grades.tolist() == QUALITY_GRADES and np.all(
        np.diff(model.thresholds) > 0
    )

    graded = (
        grade_documents(docs, model, min_grade=4)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    held_out = graded[400:600]
    held_out_grades = np.array(true_grades[400:])
    assert np.abs(held_out.expected_grade - held_out_grades).mean() < 0.25
    assert (held_out.kept == (held_out_grades >= 4)).mean() >= 0.95
    assert (
        graded.expected_grade.between(1, 5).all()
        and graded.tail_probability.between(0, 1).all()
    )
    long_grade, duplicate_grade, null_grade, empty_grade = graded.expected_grade[
        600:604
    ]
    assert (
        long_grade > 4
        and duplicate_grade == graded.expected_grade[0]
        and null_grade == empty_grade
    )

    filtered_df = drop_low_quality(docs, model, min_grade=4)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "kept"),
        [(n, "extra") for n in graded.doc_id[graded.kept]],
    )
    assert_rows_equal(grade_documents(docs.limit(0), model, 4), [])


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, None, True)),
        ([(1, 3)], (3.0, 1.0, True)),
        ([(1, 1), (None, 5)], (1.0, 0.0, False)),
    ],
)
def test_quality_model_handles_fewer_than_two_grades(spark, ratings, expected):
    docs = documents(spark, [(1, "some text"), (None, None)])
    model = fit_quality_model(docs, labels(spark, "grade", ratings))
    assert_rows_equal(
        grade_documents(docs, model, min_grade=2).drop("doc_id", "text"), [expected] * 2
    )


def test_toxicity_model_learns_toxic_sentences_from_document_labels(spark, rng):
    texts, expected_spans = [], []
    for doc_id in range(500):
        sentences = [
            random_text(rng, rng.randint(3, 12)) for _ in range(rng.randint(1, 30))
        ]
        toxic_sentences = [
            f"{random_text(rng, 3)} {rng.choice(TOXIC_WORDS)}, {random_text(rng, 2)}"
        ] * (doc_id % 4 == 0)
        sentences[rng.randint(0, len(sentences)) : 0] = toxic_sentences
        texts.append(
            "".join(sentence + rng.choice([". ", "! ", "\n"]) for sentence in sentences)
        )
        expected_spans.append(toxic_sentences)
    long_text = ". ".join(random_text(rng, 8) for _ in range(5_000))
    texts += [
        long_text,
        f"{long_text}. 😀 you SNARFISH Grobnik.",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    expected_spans += [
        [],
        ["😀 you SNARFISH Grobnik"],
        *[[]] * 2 * len(EDGE_CASE_TEXTS),
    ]

    docs = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "score", "draw"
    )
    labels_df = labels(
        spark,
        "toxic",
        ((n, len(spans)) for n, spans in enumerate(expected_spans[:400])),
    )
    model = fit_toxicity_model(docs, labels_df)
    held_out = (
        score_toxicity(docs, model).where("doc_id >= 400").orderBy("doc_id").collect()
    )
    assert [row.score >= 0.5 for row in held_out] == [
        bool(spans) for spans in expected_spans[400:]
    ]
    actual_spans = [
        [row.text[span.start : span.end] for span in row.offending] for row in held_out
    ]
    assert actual_spans == expected_spans[400:]
    assert [row.score for row in held_out if not row.text] == pytest.approx(
        [model.leak] * 4
    )
    assert_rows_equal(score_toxicity(docs.limit(0), model), [])


def test_toxicity_model_learns_every_word_in_large_vocabulary(spark):
    toxic_words = [f"{n:04d}grobnik" for n in range(1_200)]
    texts = [f"you {word}" for word in toxic_words * 6 + ["there"] * 12_000]
    labels_df = labels(
        spark, "toxic", ((n, int(text != "you there")) for n, text in enumerate(texts))
    )
    model = fit_toxicity_model(documents(spark, list(enumerate(texts))), labels_df)
    scored_df = score_toxicity(
        documents(spark, list(enumerate([*toxic_words, "there"]))), model
    )
    assert_rows_equal(
        scored_df.where("score >= 0.5").select("text"),
        [(word,) for word in toxic_words],
    )


@pytest.mark.parametrize("known", [[], [(1, 0), (2, None), (None, 1)]])
def test_toxicity_scores_are_low_without_toxic_examples(spark, known):
    docs = documents(spark, [(1, "some text"), (2, "more"), (None, None)])
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, labels(spark, "toxic", known))
    )
    assert [0 < row.score < 0.1 for row in scored_df.collect()] == [True] * 3


def test_training_sample_respects_row_and_byte_limits_and_is_deterministic(spark):
    docs = documents(spark, [(n % 300, "x" * 10) for n in range(600)])
    labels_df = labels(spark, "grade", [(n % 400, n // 400) for n in range(800)])
    row_limited = to_multiset(
        sample_labelled_documents(
            docs, labels_df, "grade", max_rows=50, max_bytes=10_000
        )
    )
    byte_limited = to_multiset(
        sample_labelled_documents(
            docs.repartition(5), labels_df, "grade", max_rows=80, max_bytes=205
        )
    )
    assert len(row_limited) == 50 and sorted(byte_limited) == sorted(row_limited)[:20]
    assert {label for *_, label in row_limited} == {1}


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (x - 1) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    solution = minimize(rosenbrock, np.array([-1.2, 1.0]), tolerance=1e-14)
    assert solution == pytest.approx([1, 1], abs=1e-4)
