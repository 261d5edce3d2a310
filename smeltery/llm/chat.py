"""Conversation formatting for fine-tuning, with loss masks aligned by byte offsets.

Each conversation is rendered as one string, recording the spans that contribute to the loss. The
string is tokenized once, with token offsets. Loss spans and token spans are both sorted, so binary
search finds the tokens of each turn, and the mask always stays aligned with the model input.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    octet_length,
    sort_array,
    struct,
)

from smeltery.llm.frames import with_struct_fields
from smeltery.llm.pieces import ENCODING_SLICE_BYTES
from smeltery.llm.tasks import batch_udf, to_struct_array
from smeltery.llm.tokenizing import TextTokenizer
from smeltery.llm.words import (
    TextBatch,
    sizes_to_bounds,
    flatten_list_column,
    lists,
    concat_ranges,
)
from smeltery.operators.numbering import running_total
from smeltery.operators.skew import join_summary
from smeltery.storage.scratch import materialize

# Approximate per-turn overhead beyond role and text, so empty turns also count toward part size.
_TURN_BYTES = 64


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that start a conversation and delimit each role's text.

    For a role not in `roles`, the role name is written between the first two `other_role` strings.

    A control string that appears in a text is escaped with a backslash after its first character,
    as in <\\/s>. Occurrences with backslashes there already get one more, so escaping is reversible.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", marker) for marker in self.markers
        ):
            raise ValueError("a control string must be a name in one pair of <> or []")
        prefixes = [prefix for prefix, _ in self.roles.values()] + [self.other_role[0]]
        if len(set(prefixes)) < len(prefixes):
            raise ValueError("each role needs an opening string of its own")

    @cached_property
    def markers(self) -> list[str]:
        """All control strings, in token id order. Their ids start after the vocabulary's."""
        role_markers = [marker for pair in self.roles.values() for marker in pair]
        return list(dict.fromkeys([self.begin, *role_markers, *self.other_role]))

    @cached_property
    def marker_pattern(self) -> re.Pattern[bytes]:
        """A regex that matches any control string."""
        return re.compile(f"({'|'.join(map(re.escape, self.markers))})".encode())

    def escape(self, text: bytes) -> bytes:
        """Escape all control strings in the text."""
        return self._spellings.sub(rb"\1\\", text)

    def unescape(self, text: bytes) -> bytes:
        """Reverse `escape`, returning the original text."""
        return self._escapes.sub(rb"\1", text)

    def render(
        self,
        turns: Iterable[tuple[str, bytes]],
        loss_roles: Iterable[str],
        learn_end: bool,
    ) -> tuple[bytes, list[tuple[int, int]]]:
        """Render a conversation as one string and return it with the loss byte spans."""
        rendered = bytearray(self.begin.encode())
        spans = []
        for role, text in turns:
            if role in self.roles:
                prefix, suffix = (marker.encode() for marker in self.roles[role])
            else:
                role_start, role_end, suffix = (
                    marker.encode() for marker in self.other_role
                )
                prefix = role_start + self.escape(role.encode()) + role_end
            start = len(rendered) + len(prefix)
            rendered += prefix + self.escape(text) + suffix
            if role in loss_roles:
                spans.append((start, len(rendered) - (0 if learn_end else len(suffix))))
        return bytes(rendered), spans

    def parse(self, formatted: bytes) -> list[tuple[str, bytes]]:
        """Parse a rendered conversation into (role, text) turns."""
        role_by_prefix = {
            prefix.encode(): role for role, (prefix, _) in self.roles.items()
        }
        segments = iter(self.marker_pattern.split(formatted)[3:])
        marker_text_pairs = zip(segments, segments)
        turns = []
        for prefix, text in marker_text_pairs:
            role = role_by_prefix.get(prefix)
            if role is None:
                role, (_, text) = self.unescape(text).decode(), next(marker_text_pairs)
            turns.append((role, self.unescape(text)))
            next(marker_text_pairs)
        return turns

    @cached_property
    def _spellings(self) -> re.Pattern[bytes]:
        patterns = (
            rf"{re.escape(text[0])}(?=\\*{re.escape(text[1:])})"
            for text in self.markers
        )
        return re.compile(f"({'|'.join(patterns)})".encode())

    @cached_property
    def _escapes(self) -> re.Pattern[bytes]:
        return re.compile(self._spellings.pattern + rb"\\")


def format_conversations(
    turns: DataFrame,
    tokenizer: TextTokenizer,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    learn_end: bool = False,
    max_part_bytes: int = 4 << 20,
) -> DataFrame:
    """Build training examples from rows of `conv_id`, `turn`, `role` and `text`.

    Each example has `conv_id`, `part`, `n_parts`, the `formatted` string, its `token_ids`, each
    token's end byte offset in `token_ends`, and a `loss_mask`. The mask covers exactly the texts of
    the `loss_roles`, plus their closing control strings if `learn_end` is set.

    Each conversation produces one row unless it exceeds `max_part_bytes`, in which case it is split
    at turn boundaries into parts of about that size and distributed across tasks. Part numbers are
    increasing but may have gaps. A single turn is never split. The tokenizer must be byte-level so
    that offsets are exact.

    A null role or text is treated as empty. Null turns sort first, ties are broken by role and
    text, and duplicate rows become repeated turns. Rows with a null id form one conversation. Empty
    input gives empty output, and other columns are ignored.
    """
    if not tokenizer.is_byte_level:
        raise ValueError("chat formatting needs a byte-level tokenizer")
    spark = turns.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    render = partial(template.render, loss_roles=loss_roles, learn_end=learn_end)
    format_udf = batch_udf(
        spark,
        lambda conversations: _format_batch(
            tokenizer_bc.value, template, render, conversations
        ),
        "formatted binary, token_ids array<int>, token_ends array<int>, loss_mask array<boolean>",
        ENCODING_SLICE_BYTES,
    )
    df = turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    examples = with_struct_fields(
        _split_conversations(df, max_part_bytes), format_udf(col("turns"))
    )
    return examples.drop("turns").withColumn(
        "formatted", col("formatted").cast("string")
    )


def extract_masked_texts(
    formatted: bytes, token_ends: np.ndarray, loss_mask: np.ndarray
) -> list[bytes]:
    """Return the spans of a formatted conversation covered by its loss mask, still escaped."""
    transitions = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False))
    offsets = np.concatenate([[0], token_ends])[transitions].reshape(-1, 2)
    return [formatted[start:end] for start, end in offsets]


def _split_conversations(df: DataFrame, max_part_bytes: int) -> DataFrame:
    """Group sorted `turns` by part, splitting oversized conversations before aggregating them."""
    size = octet_length("text").cast("long") + octet_length("role") + _TURN_BYTES
    turn = struct("turn", "role", col("text").cast("binary").alias("text"))
    sorted_turns = sort_array(collect_list(turn)).alias("turns")

    def group_as_single_part(conversations: DataFrame) -> DataFrame:
        grouped = conversations.groupBy("conv_id").agg(sorted_turns)
        return grouped.selectExpr("conv_id", "0L AS part", "1L AS n_parts", "turns")

    sizes = df.groupBy("conv_id").agg(F.sum(size).alias("size"))
    oversized = materialize(
        sizes.where(col("size") > max_part_bytes).drop("size"), "oversized"
    )
    if oversized.isEmpty():
        return group_as_single_part(df)
    oversized_turns = join_summary(df, oversized, ["conv_id"], "left_semi")
    with_offsets = running_total(oversized_turns, df.columns, {"end": size}).withColumn(
        "at", col("end") - size
    )
    start_offsets = with_offsets.groupBy("conv_id").agg(F.min("at").alias("origin"))
    numbered = join_summary(with_offsets, start_offsets, ["conv_id"])
    numbered = numbered.withColumn("part", expr(f"(at - origin) div {max_part_bytes}"))
    counts = numbered.groupBy("conv_id").agg(count_distinct("part").alias("n_parts"))
    parts = join_summary(
        numbered.groupBy("conv_id", "part").agg(sorted_turns), counts, ["conv_id"]
    )
    repartitioned = parts.repartition("conv_id", "part")
    return group_as_single_part(
        join_summary(df, oversized, ["conv_id"], "left_anti")
    ).unionByName(repartitioned)


def _format_batch(
    tokenizer: TextTokenizer,
    template: ChatTemplate,
    render: Callable,
    conversations: pa.ListArray,
) -> pa.StructArray:
    rendered = [
        render((turn["role"], turn["text"]) for turn in turns)
        for turns in conversations.to_pylist()
    ]
    formatted = pa.array([string for string, _ in rendered], pa.binary())
    strings = TextBatch.of(formatted)
    ids, offsets = _encode_with_offsets(tokenizer, template, strings)

    spans = np.array(
        [span for _, spans in rendered for span in spans], np.int64
    ).reshape(-1, 2)
    spans += np.repeat(strings.bounds[:-1], [len(spans) for _, spans in rendered])[
        :, None
    ]
    start_indices = np.searchsorted(offsets[1:], spans[:, 0], "right")
    end_indices = np.searchsorted(offsets[:-1], spans[:, 1], "left")
    mask = np.zeros(len(ids), bool)
    mask[concat_ranges(start_indices, end_indices - start_indices)] = True

    bounds = np.searchsorted(offsets, strings.bounds)
    ends = offsets[1:] - np.repeat(strings.bounds[:-1], np.diff(bounds))
    return to_struct_array(
        formatted=formatted,
        token_ids=lists(bounds, ids),
        token_ends=lists(bounds, ends.astype(np.int32)),
        loss_mask=lists(bounds, mask),
    )


def _encode_with_offsets(
    tokenizer: TextTokenizer, template: ChatTemplate, strings: TextBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and byte offsets for all strings. Each control string is a single token."""
    segments = template.marker_pattern.split(strings.data)
    bounds, ids = flatten_list_column(
        tokenizer.encode(TextBatch.of(pa.array(segments[::2], pa.large_binary())))
    )
    markers = [marker.encode() for marker in template.markers]
    marker_ids = {
        marker: len(tokenizer.token_bytes) + i for i, marker in enumerate(markers)
    }
    ids = np.insert(
        ids, bounds[1:-1], [marker_ids[marker] for marker in segments[1::2]]
    )
    sizes = np.append(tokenizer.token_bytes, [len(marker) for marker in markers])
    return ids, sizes_to_bounds(sizes[ids])
