"""Test the queries and the pipeline on the sample corpus."""

import hashlib
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from smeltery import plain_sql
from smeltery.llm import queries
from smeltery.llm.frames import read_table
from smeltery.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_named_sql,
    assert_rows_equal,
    to_multiset,
    create_df,
    run_sql,
    sample_dir,
)


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_classes, queries.archived_pages, queries.rule_verdicts],
)
def test_exact_queries_match_reference_sql(spark, query):
    assert_matches_named_sql(
        query(spark, sample_dir("sf0.01")), query.__name__, sample_dir("sf0.01")
    )


def test_url_rules_match_reference_sql_and_unmatched_urls_are_classified(spark):
    rows = queries.url_verdicts(spark, sample_dir("sf0.01")).collect()
    expected = to_multiset(
        run_sql(plain_sql.statement("url_rule_matches"), sample_dir("sf0.01"))
    )
    assert sorted((*row[:4], row.rule and row.verdict) for row in rows) == sorted(
        expected
    )
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_tokenization_queries_match_tiktoken(spark, encoding):
    data_dir = sample_dir("sf0.001")
    texts = dict(
        sorted(to_multiset(run_sql("SELECT doc_id, text FROM documents", data_dir)))
    )
    ids = {doc_id: encoding.encode_ordinary(text) for doc_id, text in texts.items()}

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (n, len(ids[n]), sha256(" ".join(map(str, ids[n]))), sha256(texts[n]))
        for n in ids
    ]
    assert_rows_equal(queries.token_round_trip(spark, data_dir), expected)
    ids_with_eos = [np.array([*token_ids, 0], "<u4") for token_ids in ids.values()]
    starts = accumulate(map(len, ids_with_eos), initial=0)
    assert_rows_equal(
        queries.stored_tokens(spark, data_dir),
        [*zip(ids, starts, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos))],
    )


@pytest.mark.parametrize(
    ("query", "label", "verdict", "recall"),
    [
        (queries.quality_grades, "quality", "int(kept)", 0.99),
        # Some sample documents are labelled toxic even though noise has replaced their toxic words.
        (queries.toxicity_scores, "toxic", "predicted", 0.87),
    ],
)
def test_classifiers_predict_held_out_positive_and_negative_labels(
    spark, query, label, verdict, recall
):
    data_dir = sample_dir("sf0.1")
    held_out_df = read_table(spark, data_dir, "labels").where(
        "crc32(string(doc_id)) % 5 = 0"
    )
    predictions_df = (
        query(spark, data_dir)
        .join(held_out_df, "doc_id")
        .selectExpr(label, f"{verdict} AS verdict")
    )
    positive_rates = dict(predictions_df.groupBy(label).avg("verdict").collect())
    assert positive_rates[0] <= 0.03 and positive_rates[1] >= recall


@pytest.fixture
def corpus(spark, rng, tmp_path: Path) -> list[tuple]:
    """Write a synthetic corpus where `doc_id // 100` is the stage expected to drop the document."""
    benchmark_item = random_text(rng, 30)
    clean_rows = [(n, random_text(rng, 120)) for n in range(40)]
    rows = [
        *clean_rows,
        (None, random_text(rng, 50_000)),
        *((100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows += [(200 + n, random_text(rng, 120).replace(" ", "!! ")) for n in range(20)]
    rows += [
        (300 + n, replace_random_words(rng, text, n % 2)) for n, text in clean_rows[:10]
    ]
    rows += [
        (400, f"{random_text(rng, 90)} {replace_random_words(rng, benchmark_item, 2)}")
    ]
    labels = [
        (doc_id, int(doc_id < 200), 0) for doc_id in [*range(25), *range(200, 212)]
    ]
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, [*rows, clean_rows[0]]), "kept", "token_ids", "class"
        ),
        "labels": create_df(spark, "doc_id bigint, quality int, toxic int", labels),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(1, benchmark_item)]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return rows


def test_each_stage_drops_only_expected_documents(
    spark, corpus, encoding, tmp_path, monkeypatch
):
    stage_outputs = []

    def spy_materialize(df, name):
        stage_outputs.append(materialize(df, name))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", spy_materialize)
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    for stage, docs in enumerate(stage_outputs[:-1], start=1):
        remaining = [
            row for row in corpus if not 100 <= (row[0] or 0) < 100 * (stage + 1)
        ]
        duplicates = corpus[:1] if stage < 3 else []
        assert_rows_equal(
            docs, [(*row, *["extra"] * 4) for row in remaining + duplicates]
        )
    expected = {doc_id: encoding.encode_ordinary(text) for doc_id, text in corpus[:41]}
    assert {row.doc_id: row.token_ids for row in result if row.round_trips} == expected


def test_every_stage_handles_empty_input(spark, corpus, tmp_path):
    for _, stage in corpus_pipeline.STAGES:
        assert_rows_equal(stage(spark, documents(spark, []), str(tmp_path)), [])
