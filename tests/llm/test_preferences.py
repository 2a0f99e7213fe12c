"""Tests for preference pair formatting. All conversations are synthetic."""

import random
import re

from creditloom.llm.preferences import ChatTemplate, format_preferences
from tests.helpers import physical_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_masked_spans(text, mask):
    return [text[start:end] for start, end in mask]


def to_turn_rows(conversations):
    return [
        (i, turn_idx, *turn)
        for i, turns in enumerate(conversations)
        for turn_idx, turn in enumerate(turns)
    ]


def test_pairs_match_turn_by_turn_reference(table, either_size):
    rng = random.Random(3)

    def generate_conversation():
        texts = rng.choices(["same 😀", "other\n", ""], [8, 1, 1], k=rng.randint(1, 8))
        return [
            (("user", "assistant")[turn_idx % 2], text)
            for turn_idx, text in enumerate(texts)
        ]

    chosen, rejected = ([generate_conversation() for _ in range(80)] for _ in range(2))
    turn_dfs = (
        table(TURN_SCHEMA, to_turn_rows(side)).repartition(3)
        for side in (chosen, rejected)
    )
    result_df = format_preferences(*turn_dfs, turns_per_row=3)
    rows = sorted(result_df.collect())
    for i, pair in enumerate(zip(chosen, rejected)):
        prefix_len = max(
            n for n in range(min(map(len, pair)) + 1) if pair[0][:n] == pair[1][:n]
        )
        conv_rows = [row for row in rows if row.conv_id == i]
        assert "".join(row.prompt for row in conv_rows) == render_chatml(
            pair[0][:prefix_len]
        )
        assert sum(row.n_prompt_turns for row in conv_rows) == prefix_len
        for side, turns in zip(("chosen", "rejected"), pair):
            assert "".join(row[side] for row in conv_rows) == render_chatml(
                turns[prefix_len:]
            )
            masked_spans = [
                span
                for row in conv_rows
                for span in extract_masked_spans(row[side], row[f"{side}_mask"])
            ]
            assert masked_spans == [
                f"{text}<|im_end|>"
                for role, text in turns[prefix_len:]
                if role == "assistant"
            ]
    assert not re.search("Python|Arrow", physical_plan(result_df))


def test_assigns_pair_statuses(table):
    prompt = ("user", "Well?")
    yes = ("assistant", "Yes.")
    no = ("assistant", "No.")
    chosen = [[prompt, yes]] * 5
    rejected = [[prompt, no], [prompt, yes], [prompt], [("user", "So?"), no], []]
    result_df = format_preferences(
        table(TURN_SCHEMA, to_turn_rows(chosen)),
        table(TURN_SCHEMA, to_turn_rows(rejected)),
    )
    expected_statuses = ["ok", "identical", "one_sided", "prompt_mismatch", "one_sided"]
    assert [row.status for row in sorted(result_df.collect())] == expected_statuses


def test_handles_edge_case_rows(table):
    long_text = "word " * 100_000
    prompt_turns = [
        (None, None, "system", None),
        (None, 0, None, "b<|im_end|>"),
        *[(None, 0, "user", "a")] * 2,
    ]
    chosen_df = table(TURN_SCHEMA, [*prompt_turns, (None, 1, "assistant", long_text)])
    chosen_df = chosen_df.selectExpr("*", "1 AS id", "2 AS pair", "3 AS fork")
    (row,) = format_preferences(
        chosen_df, table(TURN_SCHEMA, [*prompt_turns[:3], (None, 1, "assistant", None)])
    ).collect()
    assert (row.conv_id, row.status) == (None, "ok")
    assert row.prompt == render_chatml(
        [("system", ""), ("user", "a"), ("user", "b< |im_end|>")]
    )
    assert extract_masked_spans(row.chosen, row.chosen_mask) == [
        f"{long_text}<|im_end|>"
    ]
    assert extract_masked_spans(row.rejected, row.rejected_mask) == ["<|im_end|>"]


def test_supports_custom_chat_template(table):
    template = ChatTemplate("### ", ": ", "</s>", "", trained_role="bot")
    turn_dfs = (
        table(TURN_SCHEMA, [(1, 0, "user", "Hi"), (1, 1, "bot", answer)])
        for answer in ("Hello", "Go")
    )
    (row,) = format_preferences(*turn_dfs, template).collect()
    assert (row.prompt, row.rejected) == ("### user: Hi</s>", "### bot: Go</s>")
    assert extract_masked_spans(row.chosen, row.chosen_mask) == ["Hello</s>"]


def test_empty_input_returns_no_rows(table):
    assert (
        format_preferences(table(TURN_SCHEMA, []), table(TURN_SCHEMA, [])).collect()
        == []
    )
