"""Build preference-tuning examples from the chosen and rejected versions of each conversation.

The common prefix of both versions is the prompt, which is rendered and encoded once. The remaining turns of
each version are its completion, with a loss mask marking the tokens to train on. A turn is rendered as

    <|im_start|>role\\ntext<|im_end|>\\n

The two special tokens use the first two ids past the end of the vocabulary, so turn text never encodes to them.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_set,
    floor,
    ifnull,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from sheetlake.functions.text import or_empty
from sheetlake.llm.tasks import map_rows
from sheetlake.llm.vocabulary import Vocabulary
from sheetlake.operators.relational import lookup_join, running_totals
from sheetlake.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
UNKNOWN_ROLE = "unknown"

_OUTPUT_SCHEMA = """
    conv_id bigint, part bigint, n_prompt_turns int, trainable boolean, prompt string, chosen string, rejected string,
    prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected_ids array<int>, rejected_mask array<boolean>
"""


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    vocabulary: Vocabulary | None = None,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build preference pairs by conversation from two DataFrames of turns (`conv_id`, `turn`, `role`, `text`).

    Returns `conv_id`, `part`, `n_prompt_turns`, `trainable`, the rendered `prompt`, `chosen` and `rejected`, their
    `prompt_ids`, `chosen_ids` and `rejected_ids`, and `chosen_mask` and `rejected_mask`. Turns are compared in
    order by role and text; turn numbers need not match. The loss masks are true for the text and end token of
    assistant turns. A row is trainable if both completions contain an assistant turn. If the versions are
    identical, one is missing or one is a prefix of the other, the row is returned but is not trainable.

    Each conversation produces one row (part 0) unless it exceeds `turns_per_row` turns. Longer conversations are
    split into parts, whose columns should be concatenated in order. This bounds task memory without truncation.

    Null text is treated as empty, a null role as "unknown", and turns with a null `conv_id` as one conversation.
    Null turn numbers sort first, and ties are broken by role and text. Duplicate rows are dropped. Text is
    never truncated, empty inputs return no rows, and extra columns are ignored.
    """
    turns = _normalise_turns(chosen, is_chosen=True).unionByName(
        _normalise_turns(rejected, is_chosen=False)
    )
    long_counts = (
        turns.groupBy("conv_id", "is_chosen")
        .count()
        .filter(col("count") > turns_per_row)
    )
    long_conv_ids = materialize(
        long_counts.select("conv_id").distinct(), "long-conversations"
    )

    pairs = _pair_turns(
        lookup_join(turns, long_conv_ids, ["conv_id"], "left_anti").withColumn(
            "part", lit(0).cast("bigint")
        )
    )
    if not long_conv_ids.isEmpty():
        pairs = pairs.unionByName(
            _pair_turns_in_parts(
                lookup_join(turns, long_conv_ids, ["conv_id"], "left_semi"),
                turns_per_row,
            )
        )

    def extract_completion(column: str) -> Column:
        return F.slice(column, col("n_shared") + 1, size(column)).alias(column)

    prompt = F.slice("chosen", 1, col("n_shared")).alias("prompt")
    split_pairs = pairs.select(
        "conv_id",
        "part",
        prompt,
        extract_completion("chosen"),
        extract_completion("rejected"),
    )
    return map_rows(
        split_pairs,
        partial(_build_examples, vocabulary or Vocabulary.load()),
        _OUTPUT_SCHEMA,
    )


def _normalise_turns(turns: DataFrame, is_chosen: bool) -> DataFrame:
    role = ifnull("role", lit(UNKNOWN_ROLE))
    text = make_valid_utf8(or_empty("text"))
    message = struct(role.alias("role"), text.alias("text"))
    conv_id = col("conv_id").cast("bigint")
    return turns.select(
        conv_id, lit(is_chosen).alias("is_chosen"), "turn", message.alias("message")
    )


def _pair_turns(turns: DataFrame) -> DataFrame:
    """Collect the `chosen` and `rejected` messages and their common prefix length per conversation and part."""

    def collect_messages(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, struct("turn", "message"))))[
            "message"
        ]

    pairs = turns.groupBy("conv_id", "part").agg(
        collect_messages(col("is_chosen")).alias("chosen"),
        collect_messages(~col("is_chosen")).alias("rejected"),
    )
    matches = zip_with("chosen", "rejected", lambda left, right: left.eqNullSafe(right))
    return pairs.withColumn(
        "n_shared",
        (array_position(array_append(matches, False), False) - 1).cast("int"),
    )


def _pair_turns_in_parts(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Apply `_pair_turns` to conversations split across tasks. Parts after the first divergence get `n_shared` 0."""
    ranked = running_totals(
        turns.distinct(), ["conv_id", "is_chosen"], ["turn", "message"], rank=lit(1)
    )
    parts = _pair_turns(
        ranked.withColumn("part", floor((col("rank") - 1) / turns_per_row))
    )
    first_divergence = (
        parts.filter("chosen != rejected")
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    n_shared = when(col("part") > col("fork"), 0).otherwise(col("n_shared"))
    return (
        lookup_join(parts, first_divergence, ["conv_id"])
        .withColumn("n_shared", n_shared)
        .drop("fork")
    )


def _build_examples(vocabulary: Vocabulary, pairs: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, part, prompt, chosen, rejected in pairs:
        prompt_ids, _ = _encode(prompt, vocabulary)
        chosen_ids, chosen_mask = _encode(chosen, vocabulary)
        rejected_ids, rejected_mask = _encode(rejected, vocabulary)
        trainable = bool(chosen_mask.any() and rejected_mask.any())
        encoded = prompt_ids, chosen_ids, chosen_mask, rejected_ids, rejected_mask
        yield conv_id, part, len(prompt), trainable, *map(
            _render, (prompt, chosen, rejected)
        ), *encoded


def _render(messages: list[dict]) -> str:
    return "".join(
        f"{TURN_START}{message['role']}\n{message['text']}{TURN_END}\n"
        for message in messages
    )


def _encode(
    messages: list[dict], vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and a loss mask. Header and text are encoded separately so no token is partially masked."""
    segments, segment_mask = [np.empty(0, np.int32)], [False]
    for message in messages:
        header, end_token, newline = _encode_turn_delimiters(
            message["role"], vocabulary
        )
        is_trained = message["role"] == TRAINED_ROLE
        segments += [header, vocabulary.encode(message["text"]), end_token, newline]
        segment_mask += [False, is_trained, is_trained, False]
    return np.concatenate(segments, dtype=np.int32), np.repeat(
        segment_mask, [len(segment) for segment in segments]
    )


@lru_cache(maxsize=64)
def _encode_turn_delimiters(
    role: str, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start_id = vocabulary.size
    end_id = vocabulary.size + 1
    return (
        np.append(start_id, vocabulary.encode(f"{role}\n")),
        np.array([end_id]),
        vocabulary.encode("\n"),
    )
