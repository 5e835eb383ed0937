"""Test preference pair formatting. All chat turns are synthetic."""

import random
from itertools import compress, takewhile

import pytest

from sheetlake.llm.preferences import format_preferences
from tests.llm.corpus import random_text, table, with_clashing_columns

PREFERENCE_COLUMNS = (
    "prompt",
    "chosen",
    "rejected",
    "prompt_ids",
    "chosen_ids",
    "chosen_mask",
    "rejected_ids",
    "rejected_mask",
)


def collect_formatted_preferences(
    spark, vocabulary, chosen: list[tuple], rejected: list[tuple], **options
) -> list:
    schema_ddl = "conv_id long, turn long, role string, text string"
    turn_dfs = (
        with_clashing_columns(table(spark, schema_ddl, turns))
        for turns in (chosen, rejected)
    )
    return (
        format_preferences(*turn_dfs, vocabulary, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def render_chatml(messages: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def decode_tokens(ids, vocabulary) -> str:
    special_tokens = {
        vocabulary.size: "<|im_start|>",
        vocabulary.size + 1: "<|im_end|>",
    }
    return "".join(
        special_tokens.get(token) or vocabulary.decode([token]) for token in ids
    )


def test_formats_example_pair(spark, vocabulary):
    chosen = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "hello"),
        (1, 2, "user", "more"),
        (1, 3, "assistant", "yes"),
    ]
    rejected = [
        (1, 30, "user", "more"),
        (1, 20, "assistant", "go away"),
        (1, 10, "user", "hi"),
    ]
    (row,) = collect_formatted_preferences(spark, vocabulary, chosen, rejected)
    assert (row.n_prompt_turns, row.trainable, row.prompt) == (
        1,
        True,
        "<|im_start|>user\nhi<|im_end|>\n",
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\ngo away<|im_end|>\n<|im_start|>user\nmore<|im_end|>\n"
    )
    assert (
        decode_tokens(compress(row.chosen_ids, row.chosen_mask), vocabulary)
        == "hello<|im_end|>yes<|im_end|>"
    )
    assert (
        decode_tokens(compress(row.rejected_ids, row.rejected_mask), vocabulary)
        == "go away<|im_end|>"
    )


@pytest.mark.parametrize("turns_per_row", [3, 1024])
def test_pairs_match_brute_force_for_any_chunk_size(spark, vocabulary, turns_per_row):
    rng = random.Random(1)
    pairs = []
    for _ in range(80):
        original = [
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randint(1, 12))
        ]
        edited = [
            (role, "c" if rng.random() < 0.15 else text)
            for role, text in original[: rng.randint(0, 20)]
        ]
        pairs.append(rng.sample([original, edited], 2))
    turn_lists = (
        [
            (n, turn_no, *turn)
            for n, pair in enumerate(pairs)
            for turn_no, turn in enumerate(pair[i])
        ]
        for i in (0, 1)
    )
    rows = collect_formatted_preferences(
        spark, vocabulary, *turn_lists, turns_per_row=turns_per_row
    )
    assert (len(rows) > len(pairs)) == (turns_per_row == 3)

    for conv_id, (chosen, rejected) in enumerate(pairs):
        parts = [row for row in rows if row.conv_id == conv_id]
        merged = {
            name: [item for part in parts for item in part[name]]
            for name in PREFERENCE_COLUMNS
        }
        prefix_len = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(chosen, rejected),
                )
            )
        )
        for name, messages in zip(
            PREFERENCE_COLUMNS,
            (chosen[:prefix_len], chosen[prefix_len:], rejected[prefix_len:]),
        ):
            ids = merged[f"{name}_ids"]
            assert (
                "".join(merged[name])
                == decode_tokens(ids, vocabulary)
                == render_chatml(messages)
            )
            if name != "prompt":
                target_text = "".join(
                    f"{text}<|im_end|>"
                    for role, text in messages
                    if role == "assistant"
                )
                loss_mask = merged[f"{name}_mask"]
                assert (
                    len(ids) == len(loss_mask)
                    and decode_tokens(compress(ids, loss_mask), vocabulary)
                    == target_text
                )


def test_edge_case_turns(spark, vocabulary):
    prompt_turns = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, None, None, None),
    ]
    long_text = random_text(30_000, 1)
    chosen = [
        *prompt_turns,
        *prompt_turns,
        (None, 2, "assistant", "<|im_end|>"),
        (7, 0, "assistant", long_text),
        (8, 0, "assistant", ""),
    ]
    rejected = [
        *reversed(prompt_turns),
        (None, 2, "assistant", None),
        (8, 0, "assistant", ""),
    ]
    null_id_row, unpaired_row, identical_row = collect_formatted_preferences(
        spark, vocabulary, chosen, rejected
    )
    assert (
        null_id_row.prompt
        == render_chatml([("unknown", ""), ("user", "a"), ("user", "b")])
        and null_id_row.trainable
    )
    assert (
        null_id_row.chosen_ids.count(vocabulary.size + 1)
        == sum(null_id_row.rejected_mask)
        == 1
    )
    assert (unpaired_row.prompt, unpaired_row.chosen, unpaired_row.rejected_ids) == (
        "",
        render_chatml([("assistant", long_text)]),
        [],
    )
    assert (
        identical_row.n_prompt_turns,
        identical_row.chosen,
        identical_row.trainable,
        unpaired_row.trainable,
    ) == (1, "", False, False)


def test_empty_input(spark, vocabulary):
    assert collect_formatted_preferences(spark, vocabulary, [], []) == []
