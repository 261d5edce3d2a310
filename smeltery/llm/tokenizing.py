"""Batch text tokenization using the Hugging Face `tokenizers` library."""

import os
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from smeltery.llm.pieces import PieceCache
from smeltery.llm.words import TextBatch, sizes_to_bounds, lists

# Limits memory use: `tokenizers` holds a few hundred bytes per input token.
_PIECES_PER_CALL = 256


class TextTokenizer:
    """A tokenizer that never adds tokens or truncates, and treats special tokens as plain text."""

    def __init__(self, definition: str):
        self.definition = definition

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer from its JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return type(self), (self.definition,)

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying `Tokenizer`. Parallelism defaults to off, as Spark runs a task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def is_byte_level(self) -> bool:
        """Whether the tokenizer applies only byte-level regex pre-tokenization and BPE merges."""
        tokenizer = self.library
        pre_tokenizer = self.library.pre_tokenizer
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and isinstance(model := tokenizer.model, BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """Byte length of each byte-level token, indexed by id. Each character is one input byte."""
        vocabulary = self.library.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Return each text's token ids, as `tokenizers` would. Invalid UTF-8 becomes U+FFFD."""
        if self.is_byte_level:
            return self._cache.encode(texts, self._encode_pieces)
        strings = (text.decode(errors="replace") for text in texts.column().to_pylist())
        ids = [
            self.library.encode(string, add_special_tokens=False).ids
            for string in strings
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache()

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        """Encode pieces in pre-tokenized batches, then split the ids by piece using byte lengths."""
        words = [piece.decode(errors="replace") for piece in pieces]
        token_ids = []
        for start in range(0, len(words), _PIECES_PER_CALL):
            sequence = words[start : start + _PIECES_PER_CALL]
            (encoding,) = self.library.encode_batch_fast(
                [sequence], is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoding.ids
        ids = np.array(token_ids, np.int32)
        byte_bounds = sizes_to_bounds([len(word.encode()) for word in words])
        return lists(
            np.searchsorted(sizes_to_bounds(self.token_bytes[ids]), byte_bounds), ids
        )
