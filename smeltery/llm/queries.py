"""Queries that run each corpus operator on a full table, from a folder of `<table>.parquet` tables.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id,
text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text). Vocabularies
are loaded from `tokenizer_dir`, which defaults to $TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    sha2,
    size,
    substring_index,
    try_element_at,
    when,
)

from smeltery.functions.logic import any_of, is_true
from smeltery.llm import digests
from smeltery.llm.bpe import BytePairCodec, round_trip
from smeltery.llm.chat import format_conversations
from smeltery.llm.decontamination import flag_contaminated
from smeltery.llm.frames import read_table
from smeltery.llm.near_duplicates import find_near_duplicates
from smeltery.llm.pieces import resolve_tokenizer_path
from smeltery.llm.quality_classifier import (
    OrdinalModel,
    fit_quality_model,
    grade_documents,
)
from smeltery.llm.quality_rules import BASE_RULES, apply_rules
from smeltery.llm.sketches import SimilarityConfig
from smeltery.llm.token_files import read_token_files, write_token_files
from smeltery.llm.tokenizing import TextTokenizer
from smeltery.llm.toxicity import fit_toxicity_model, score_toxicity
from smeltery.llm.urls import UrlRule, classify_urls
from smeltery.llm.warc import PAGE_FIELD, REVISITED_PAGE_FIELD, read_warc, write_warc
from smeltery.sources.extracts import EXTRACT_LOAD_TIME
from smeltery.storage.scratch import scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Ordinal grades derived from the two labels: junk, well-formed but toxic, and clean prose.
JUNK, WELL_FORMED, CLEAN = range(3)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a component, linking at 85% similarity or more on 3-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, percent=85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to models trained on those rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score", "reject_probability"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, marking it as kept if it is likely well-formed."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return grade_documents(documents, quality_model(spark, data_dir), WELL_FORMED).drop(
        "text"
    )


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Fit the corpus quality model on the training labels, excluding the holdout set."""
    grade = (
        when(col("quality") == 0, JUNK)
        .when((col("quality") > 0) & is_true(col("toxic") > 0), WELL_FORMED)
        .when(col("quality") > 0, CLEAN)
    )
    ratings = _read_training_labels(spark, data_dir).withColumn("grade", grade)
    return fit_quality_model(read_table(spark, data_dir, "documents"), ratings)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(documents, codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        digests.ids_sha256(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, verbatim or with words changed."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to token files, each terminated by id 0, and return offsets and checksums."""
    tokenizer = TextTokenizer.from_file(
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    path = scratch_folder(spark, "tokens").path
    write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer, path, end_id=0
    )
    checksum = digests.ids_crc32(spark, col("token_ids")).alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back the record metadata for each page."""
    path = scratch_folder(spark, "archives").path
    write_warc(read_table(spark, data_dir, "pages"), path, EXTRACT_LOAD_TIME)

    def get_header(name: str) -> Column:
        return try_element_at("fields", lit(name.lower()))

    return read_warc(spark, path).select(
        get_header(PAGE_FIELD).cast("long").alias("page_id"),
        "payload_bytes",
        substring_index(get_header("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        get_header(REVISITED_PAGE_FIELD).cast("long").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training labels, then score each document and count its offending sentences."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(documents, _read_training_labels(spark, data_dir))
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("offending").cast("long").alias("offending_sentences"),
    )


def formatted_chats(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations for training and return digests of the data read back from them."""
    tokenizer = TextTokenizer.from_file(
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return digests.compute_conversation_digests(
        format_conversations(conversations, tokenizer)
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails a base rule, and whether it is kept."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    results = apply_rules(documents, report=metric_names)
    # The base rules only compare metrics, so they work on Spark columns as well as NumPy arrays.
    base_failed = any_of(rule.rejects(results) for rule in BASE_RULES)
    return results.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def _is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out from training to measure accuracy."""
    return is_true(crc32(col("doc_id").cast("string")) % 5 == 0)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~_is_held_out())
