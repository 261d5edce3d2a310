"""Test token file contents, Parquet layout, predicate pushdown and column pruning."""

from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from smeltery.llm.token_files import (
    TokenLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan, scanned_rows, settings

TEXTS = [random_text(Random(n), n % 90) for n in range(3_000)]
SMALL_PAGES = {"row_group_bytes": 32 << 10, "page_bytes": 16 << 10, "page_rows": 16}


@pytest.fixture(scope="module")
def dataset(spark, tokenizer, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tokens") / "dataset")
    docs = documents(spark, Random(1).sample(list(enumerate(TEXTS)), len(TEXTS)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            docs, tokenizer, path, end_id=0, layout=TokenLayout(**SMALL_PAGES)
        )
    return path


@pytest.fixture(scope="module")
def expected_ids(encoding) -> list[list[int]]:
    return [[*encoding.encode_ordinary(text), 0] for text in TEXTS]


def test_files_contain_all_token_ids_in_document_order(spark, dataset, expected_ids):
    starts = accumulate(map(len, expected_ids), initial=0)
    expected = [
        (n, start, len(ids), ids)
        for n, (ids, start) in enumerate(zip(expected_ids, starts))
    ]
    assert sorted(read_token_files(spark, dataset).collect()) == expected
    files = sorted(Path(dataset).glob("*.parquet"))
    assert len(files) > 1
    stored_ids = [
        ids for file in files for ids in pq.read_table(file)["token_ids"].to_pylist()
    ]
    assert stored_ids == expected_ids


def test_files_have_small_row_groups_page_indexes_and_configured_encodings(dataset):
    metadata = pq.read_metadata(min(Path(dataset).glob("*.parquet")))
    doc_id_chunk, *_, token_ids_chunk = map(
        metadata.row_group(0).column, range(metadata.num_columns)
    )
    assert metadata.num_row_groups > 1
    assert doc_id_chunk.has_column_index and token_ids_chunk.has_offset_index
    assert (
        "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
        and "RLE_DICTIONARY" in token_ids_chunk.encodings
    )


def test_reads_skip_pages_and_prune_columns(spark, dataset, expected_ids):
    single_doc_df = read_token_files(spark, dataset).where("doc_id = 1234")
    assert [row.token_ids for row in single_doc_df.collect()] == [expected_ids[1234]]
    assert scanned_rows(single_doc_df) < 60
    assert "token_ids" not in get_final_plan(
        read_token_files(spark, dataset).drop("token_ids")
    )
    assert scanned_rows(read_token_range(spark, dataset, 200_000, 200_100)) < 100


@pytest.mark.parametrize(
    ("start", "end"), [(0, 1), (777, 150_000), (400_000, 10**9), (10**9, 10**10)]
)
def test_read_token_range_returns_exact_slice(spark, dataset, expected_ids, start, end):
    rows = sorted(read_token_range(spark, dataset, start, end).collect())
    all_tokens = [token for ids in expected_ids for token in ids]
    assert [token for row in rows for token in row.token_ids] == all_tokens[start:end]


def test_delta_encoding_handles_edge_case_rows(spark, tokenizer, encoding, tmp_path):
    rows = [
        (None, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "<|endoftext|>"),
        (9, "<|endoftext|>"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "shard", "tie")
    path = tmp_path / "tokens"
    write_token_files(docs, tokenizer, str(path), layout=TokenLayout("delta"))
    stored_rows = (
        read_token_files(spark, str(path)).orderBy("doc_id", "start").collect()
    )
    expected = [encoding.encode_ordinary(text or "") for _, text in rows]
    assert [row.token_ids for row in stored_rows] == expected
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    token_ids_chunk = (
        pq.read_metadata(min(path.glob("*.parquet"))).row_group(0).column(5)
    )
    assert "DELTA_BINARY_PACKED" in token_ids_chunk.encodings


def test_empty_dataset_is_readable_and_not_overwritten(spark, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, []), tokenizer, path, end_id=0)
    assert_rows_equal(read_token_files(spark, path), [])
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), tokenizer, path)
