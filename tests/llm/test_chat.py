"""Tests for chat formatting. All chat turns in this file are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, length, lit, repeat

from glyphmill.llm import chat, queries
from glyphmill.llm.chat import audit_chats, format_chats
from glyphmill.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
)
from tests.llm.corpora import EDGE_CASE_SAMPLES, has_same_rows
from tests.support import read_arrow


def table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def expected_audit(ordered_rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in ordered_rows:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def run_audit(windows):
    return audit_chats(windows).drop("formatted_chars", "n_windows")


def test_query_preserves_turns_and_loss_mask_covers_each_response_once(
    spark, sample_dir
):
    turns = read_arrow(sample_dir, "conversations").sort_by("turn").to_pylist()
    assert has_same_rows(
        run_audit(queries.chat_windows(spark, sample_dir)),
        expected_audit(map(dict.values, turns)),
    )


def test_applies_chat_template_and_loss_mask(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "</s>[INST] é"),
        (1, 2, "assistant", "🙂 <|user|>"),
    ]
    (window,) = format_chats(table(spark, rows), learn_turn_end=True).collect()
    response = "🙂 <\\|user|\\></s>\n"
    assert (
        window.text
        == f"<|system|>\nBe brief.</s>\n<|user|>\n<\\/s>[\\INST] é</s>\n<|assistant|>\n{response}"
    )
    assert [
        window.text[span.start : span.start + span.length] for span in window.loss_spans
    ] == [response]


def test_escaping_removes_control_strings_and_round_trips(spark):
    fragments = [*CONTROL_STRINGS, "\\", "<", "|", ">", "/s", "\n", "$1", ""]
    texts = spark.createDataFrame(
        [("".join(parts),) for parts in product(fragments, repeat=3)], "text string"
    )
    text = col("text")
    for row in texts.select(
        text, escape(text), parse_turns(repeat(render_turn(text, text), 2))
    ).collect():
        assert not any(control in row[1] for control in CONTROL_STRINGS)
        assert row[2] == [(row.text, row.text)] * 2


@pytest.mark.parametrize(("budget", "history"), [(200, 70), (150, 0), (120, 110)])
def test_windows_retain_system_turn_and_max_history_within_token_budget(
    spark, monkeypatch, budget, history
):
    monkeypatch.setattr(chat, "BLOCK_BITS", 4)
    monkeypatch.setattr(chat, "SECTION_TURNS", 1)
    rng = random.Random(0)
    rows = []
    rendered = defaultdict(list)
    for conv_id, n_turns in enumerate([600, *(rng.randint(1, 14) for _ in range(80))]):
        for turn in range(n_turns):
            role = (
                "system"
                if turn == conv_id % 2 == 0
                else ("user", "assistant")[turn % 2]
            )
            text = str(turn) + "x" * rng.choice([0, 5, 10, 20, 20, 40, 90, 260])
            rows.append((conv_id, 3 * turn - 7, role, text))
            rendered[conv_id].append(f"<|{role}|>\n{text}</s>\n")
    windows = format_chats(
        table(spark, rng.sample(rows, len(rows))), budget, history, length
    )
    assert has_same_rows(run_audit(windows), expected_audit(rows))

    for window in windows.collect():
        assert (window.section is None) == (window.conv_id > 0)
        turns = rendered[window.conv_id]
        first_turn = window.first_turn
        system = turns[:1] if window.conv_id % 2 == 0 and first_turn else []
        targets = turns[
            first_turn : first_turn + window.text.count("</s>") - window.n_context_turns
        ]
        capacity = budget - len("".join(system))
        history_budget = min(history, capacity // 2, capacity - len("".join(targets)))
        history_start = first_turn
        while (
            history_start > len(system)
            and len("".join(turns[history_start - 1 : first_turn])) <= history_budget
        ):
            history_start -= 1
        assert window.text == "".join(
            system + turns[history_start:first_turn] + targets
        )
        assert (window.n_tokens, window.over_budget) == (
            len(window.text),
            len(window.text) > budget,
        )
        assert not window.over_budget or len(targets) == 1
        assert len("".join(turns)) > budget or targets == turns


def test_handles_edge_case_rows(spark):
    rows = [
        (1, turn, ("assistant", "user")[turn % 2], text)
        for turn, text in enumerate(EDGE_CASE_SAMPLES)
    ]
    rows += [
        (None, 0, None, "no role"),
        (None, 1, "assistant", "no id"),
        (3, None, None, None),
    ]
    rows += [
        (2, 0, "system", "s"),
        (2, 0, "system", "s"),
        (2, 5, "assistant", "twice"),
        (2, 5, "assistant", "twice"),
    ]
    rows += [
        (2, 5, "user", "tie"),
        (2, 2**62, "to|>\nol", "\\"),
        (2, None, "assistant", "no turn"),
    ]
    turns = table(spark, rows[::-1]).withColumns(
        {name: lit("clash") for name in ("key", "tokens", "position")}
    )
    assert has_same_rows(run_audit(format_chats(turns, 40, 12)), expected_audit(rows))
    assert audit_chats(format_chats(table(spark, []))).collect() == []


@pytest.mark.usefixtures("large_scale_plans")
@pytest.mark.parametrize("first_role", ["system", "user"])
def test_splits_skewed_conversation_into_sections(spark, first_role):
    roles = [first_role, *["user", "assistant", "system"] * 9000]
    rows = [(None, turn, role, f"text {turn}") for turn, role in enumerate(roles)]
    windows = format_chats(table(spark, rows), 100, 30)
    assert has_same_rows(run_audit(windows), expected_audit(rows))
    later_windows = windows.where("first_turn > 0").collect()
    assert {window.section for window in later_windows} == {0, 1, 2, 3}
    assert all(
        window.n_context_turns > (first_role == "system") and not window.over_budget
        for window in later_windows
    )
    assert {
        window.text.startswith("<|system|>\ntext 0<") for window in later_windows
    } == {first_role == "system"}


def test_plan_has_single_shuffle_and_no_python_udfs(spark, small_dir):
    windows = queries.chat_windows(spark, small_dir)
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
        and "Arrow" not in plan
    )
