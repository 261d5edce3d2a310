"""Synthetic text generators and small DataFrame builders for the corpus operator tests."""

import re
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ra", "so", "tü", "ve", "zé"]
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ["", *SYLLABLES]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\u00a0\u2028",
    "Ünï 😀 \0 \x1c",
    "x" * 200_000,
]


def random_text(rng: Random, n_words: int) -> str:
    """Return `n_words` random vocabulary words separated by spaces."""
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique out-of-vocabulary words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})
