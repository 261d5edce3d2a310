from collections.abc import Iterator
from random import Random

import pytest
import tiktoken

from smeltery.llm.bpe import BytePairCodec
from smeltery.llm.pieces import SPLIT_PATTERN, resolve_tokenizer_path
from smeltery.llm.queries import RANK_FILE, TOKENIZER_FILE
from smeltery.llm.tokenizing import TextTokenizer
from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def few_tasks(spark) -> Iterator[None]:
    """Limit parallelism so tables span multiple partitions without one Python task per core."""
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        yield


@pytest.fixture
def rng() -> Random:
    return Random(7)


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="session")
def encoding(codec) -> tiktoken.Encoding:
    """Return a tiktoken encoding with the same vocabulary, as a reference implementation."""
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def tokenizer() -> TextTokenizer:
    return TextTokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
