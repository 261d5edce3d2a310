"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Cheap filters run first to reduce the input to the expensive stages. Each stage reads the previous
stage's output and is materialized as Parquet in the cluster's checkpoint directory, so losing an
executor recomputes at most one stage. `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables.

Every stage except the last only filters rows and preserves all input columns, regardless of their
names. All stages process the full text, treat null text as empty, treat a null id as a regular id,
and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from smeltery.llm.bpe import BytePairCodec, round_trip
from smeltery.llm.decontamination import drop_contaminated
from smeltery.llm.frames import read_table
from smeltery.llm.near_duplicates import drop_near_duplicates
from smeltery.llm.pieces import resolve_tokenizer_path
from smeltery.llm.quality_classifier import drop_low_quality
from smeltery.llm.quality_rules import drop_rejected_documents
from smeltery.llm.queries import RANK_FILE, WELL_FORMED, quality_model
from smeltery.llm.sketches import SimilarityConfig
from smeltery.storage.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including empty ones. Does not deduplicate."""
    return drop_rejected_documents(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as low quality. Does not deduplicate.

    If there are no labels, all rows are kept. The model is trained on the unfiltered corpus
    because the quality rules remove most low-quality examples.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir), WELL_FORMED)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Keep all empty texts."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that overlap a benchmark item. Keep empty texts and uncontaminated duplicates."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `token_ids`, `n_tokens` and `round_trips`.

    `round_trips` is true if the tokens decode back to the original text.
    """
    codec = BytePairCodec.from_file(resolve_tokenizer_path(RANK_FILE))
    decoded_df = round_trip(docs.select("doc_id", "text"), codec)
    original_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return decoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == original_bytes).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
