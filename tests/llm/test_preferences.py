"""Tests for preference pair formatting. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from os.path import commonprefix

import pytest

from quarterbook.core import ordering
from quarterbook.core.frames import create_local_df
from quarterbook.llm.preferences import ChatTemplate, format_preferences
from tests.compare import assert_rows_equal, get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_turns_by_conversation(rows: list[tuple]) -> dict:
    turns_by_conv = defaultdict(set)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].add(
            (-1 if turn is None else turn, role or "unknown", text or "")
        )
    return {conv_id: sorted(turns) for conv_id, turns in turns_by_conv.items()}


def rendered(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in turns)


def compute_expected_pairs(chosen: list[tuple], rejected: list[tuple]) -> dict:
    sides = (group_turns_by_conversation(chosen), group_turns_by_conversation(rejected))
    expected = {}
    for conv_id in {*sides[0], *sides[1]}:
        conversation_pair = [side.get(conv_id, []) for side in sides]
        prompt = commonprefix(conversation_pair)
        completions = [turns[len(prompt) :] for turns in conversation_pair]
        target_texts = [
            [f"{text}<|im_end|>" for _, role, text in turns if role == "assistant"]
            for turns in completions
        ]
        expected[conv_id] = [
            rendered(prompt),
            *map(rendered, completions),
            *target_texts,
        ]
    return expected


def merge_pair_parts(result_df) -> dict:
    """Concatenate each pair's prompt, completions and loss-mask target texts across its parts."""
    merged = defaultdict(lambda: ["", "", "", [], []])
    for row in result_df.orderBy("part").collect():
        target_texts = [
            [row[side][start:end] for start, end in row[f"{side}_mask"]]
            for side in ("chosen", "rejected")
        ]
        for index, value in enumerate(
            [row.prompt, row.chosen, row.rejected, *target_texts]
        ):
            merged[row.conv_id][index] += value
    return merged


def test_formats_single_pair_with_custom_template(spark):
    prompt_turns = [(1, 0, "user", "2+2?"), (1, 1, "bot", "4"), (1, 2, "user", "🙂+3?")]
    chosen_df = create_local_df(
        spark,
        [*prompt_turns, (1, 3, "bot", "7"), (1, 4, "user", "ok"), (1, 5, "bot", "🙂")],
        TURNS_SCHEMA,
    )
    rejected_df = create_local_df(
        spark, [*prompt_turns, (1, 3, "bot", "no"), (1, 4, "user", "ok")], TURNS_SCHEMA
    )
    [row] = format_preferences(
        chosen_df, rejected_df, ChatTemplate("[", "]", "'", " "), ["bot"]
    ).collect()
    assert row[:5] == (
        1,
        0,
        "[user]2+2?' [bot]4' [user]🙂+3?' ",
        "[bot]7' [user]ok' [bot]🙂' ",
        "[bot]no' [user]ok' ",
    )
    assert row[5:] == ([(5, 7), (23, 25)], [(5, 8)], 3, 3, 2)


@pytest.mark.parametrize("hot", [False, True], ids=["small groups", "hot conversation"])
def test_edge_case_pairs_match_brute_force(spark, monkeypatch, large_scale_paths, hot):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None]
    texts = ["yes", "no", "é🙂\n", "", None]
    turn_counts = {conv_id: rng.randint(0, 8) for conv_id in [None, *range(150)]} | {
        0: 700
    }
    chosen = [
        (
            conv_id,
            rng.choice([turn] * 8 + [0, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    rejected = [
        (*row[:3], "other") if rng.random() < (0.2 if row[0] else 0.005) else row
        for row in chosen
    ]
    chosen += [
        *chosen[:40],
        (200, 0, "assistant", "long " * 400_000),
        (3, 99, "assistant", "goes on"),
    ]
    rejected += [(201, 0, "user", "no chosen side")]
    if hot:
        monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 100)
    input_dfs = (
        create_local_df(spark, rows, TURNS_SCHEMA).selectExpr(
            "*", "1 AS pos", "2 AS chosen"
        )
        for rows in (chosen, rejected)
    )
    result_df = format_preferences(*input_dfs, turns_per_row=50 if hot else 1024)
    assert merge_pair_parts(result_df) == compute_expected_pairs(chosen, rejected)
    assert (result_df.filter("part > 0").count() > 0) == hot


def test_empty_inputs_return_no_rows(spark):
    assert_rows_equal(
        format_preferences(
            create_local_df(spark, [], TURNS_SCHEMA),
            create_local_df(spark, [], TURNS_SCHEMA),
        ),
        [],
    )


def test_unskewed_input_uses_one_shuffle_and_no_python_udfs(spark):
    turns_df = create_local_df(
        spark, [(1, 0, "user", "hi"), (2, 0, "user", "ho")], TURNS_SCHEMA
    )
    plan = get_physical_plan(format_preferences(turns_df, turns_df))
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )
