"""Exact round-trip tests for chat windows. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortrank.llm import chat
from cohortrank.llm.chat import (
    WindowBudget,
    Turn,
    audit_windows,
    split_into_windows,
    format_conversations,
)
from cohortrank.llm.tokens import read_tokenizer
from tests.comparison import assert_rows_equal
from tests.llm.corpora import generate_text, read_rows, table

SPECIAL_TOKENS = [chat.OPEN, chat.SAY, chat.CLOSE, "<|endoftext|>"]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*SPECIAL_TOKENS, *"\\<>/\n é", "turn>", "say>"])
).map("".join)
SMALL_BUDGET = WindowBudget(
    max_tokens=150, history_turns=2, history_tokens=80, segment_turns=16
)


def create_conversations_df(spark, rows):
    str_type, int_type = pa.string(), pa.int64()
    return table(
        spark, rows, conv_id=int_type, turn=int_type, role=str_type, text=str_type
    )


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected digests for each conversation. Rows must be in turn order."""
    turns_by_conv_id = defaultdict(list)
    for conv_id, _, role, text in rows:
        turns_by_conv_id[conv_id].append((role or "", text or ""))
    audits = []
    for conv_id, turns in turns_by_conv_id.items():
        conv_hash = sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_text = "".join(text for role, text in turns if role == "assistant")
        loss_digest = sha256(loss_text.encode()).hexdigest()
        audits.append(
            (conv_id, len(turns), conv_hash.hexdigest(), len(loss_text), loss_digest)
        )
    return audits


@given(st.lists(st.tuples(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)))
def test_escaped_turns_contain_no_special_tokens_and_round_trip(turns):
    escaped = [(chat.escape(role), chat.escape(text)) for role, text in turns]
    assert not any(
        token in part for token in SPECIAL_TOKENS for turn in escaped for part in turn
    )
    window = "".join(
        f"{chat.OPEN}{role}{chat.SAY}{text}{chat.CLOSE}" for role, text in escaped
    )
    assert chat.parse_turns(window) == turns


def test_windows_keep_system_prompt_repeat_history_and_end_after_assistant_turn():
    roles = {"s": "system", "u": "user", "a": "assistant"}
    token_counts = {"s": 2, "u1": 2, "a1": 2, "u2": 3, "a2": 3, "u3": 20, "a3": 1}
    turns = [
        Turn(roles[name[0]], name, n_tokens) for name, n_tokens in token_counts.items()
    ]
    windows = split_into_windows(turns, WindowBudget(max_tokens=10, history_tokens=3))
    assert [
        [" ".join(turn.text for turn in part) for part in window] for window in windows
    ] == [
        ["", "s u1 a1"],
        ["s a1", "u2 a2"],
        ["s", "u3"],
        ["s", "a3"],
    ]


def test_long_conversation_is_split_within_token_budget(spark):
    rows = [(1, 0, "system", "Be brief.")]
    rows += [
        (1, n, ("assistant", "user")[n % 2], generate_text(1 + n % 5, n))
        for n in range(1, 200)
    ]
    windows = format_conversations(
        create_conversations_df(spark, rows[::-1]), SMALL_BUDGET
    ).collect()
    tokenizer = Tokenizer.from_str(read_tokenizer())
    seen_turns = []
    targets = []
    for window in sorted(windows):
        turns = chat.parse_turns(window.text)
        history = turns[1 : window.context_turns]
        assert (
            window.n_tokens
            == len(tokenizer.encode(window.text).ids)
            <= SMALL_BUDGET.max_tokens
        )
        assert turns[0] == ("system", "Be brief.")
        assert not seen_turns or (
            0 < len(history) <= 2 and history == seen_turns[-len(history) :]
        )
        seen_turns += turns[window.context_turns :]
        targets += [window.text[start:end] for start, end in window.loss_spans]
    assert len({window.segment for window in windows}) == 13
    assert seen_turns == [row[2:] for row in rows]
    assert targets == [text for *_, role, text in rows if role == "assistant"]


def test_gaps_in_turn_numbers_do_not_affect_windows(spark, either_route):
    # One synthetic conversation numbered in steps of 1, 10 and 1,000, plus its first five turns.
    turns = [("system", "Be brief.")]
    turns += [
        (("assistant", "user")[n % 2], generate_text(1 + n % 3, n))
        for n in range(1, 50)
    ]
    rows = [
        (step, n * step, *turn)
        for step in (1, 10, 1000)
        for n, turn in enumerate(turns)
    ]
    rows += [(0, n * 1000, *turn) for n, turn in enumerate(turns[:5])]
    formatted_df = format_conversations(
        create_conversations_df(spark, rows), SMALL_BUDGET
    )
    windows = defaultdict(list)
    for conv_id, *window in sorted(formatted_df.collect()):
        windows[conv_id].append(window)
    assert windows[1] == windows[10] == windows[1000]
    assert len(windows[0]) == 1
    audit_df = chat.audit_formatting(create_conversations_df(spark, rows), SMALL_BUDGET)
    assert_rows_equal(audit_df, audit_windows(formatted_df).collect())


def test_history_skips_system_turns_and_spans_multiple_segments(spark):
    # A synthetic conversation with a null id.
    roles = {"s": "system", "u": "user", "a": "assistant"}
    names = "s1 u1 a1 u2 s2 s3 a2".split()
    rows = [(None, 7 * n, roles[name[0]], name) for n, name in enumerate(names)]
    budget = WindowBudget(history_turns=3, segment_turns=2)
    last_window = (
        format_conversations(create_conversations_df(spark, rows), budget)
        .orderBy("segment")
        .collect()[-1]
    )
    assert [text for _, text in chat.parse_turns(last_window.text)] == [
        "s1",
        "u1",
        "a1",
        "u2",
        "a2",
    ]


def test_sample_and_edge_case_conversations_round_trip(spark, tiny_dir, either_route):
    rows = sorted(tuple(row.values()) for row in read_rows(tiny_dir, "conversations"))
    rows += [
        (-1, -3, "user", "".join(SPECIAL_TOKENS) + "\\"),
        (-1, 0, None, "no role"),
        *[(-1, 15, "assistant", "repeated")] * 40,
        (-1, 15, "user", "tied"),
        (-1, 16, "system", "late"),
        (-1, 900, "assistant", generate_text(20_000, 1)),
        (-1, None, "assistant", None),
        (None, 0, "assistant", "\\</turn>\n😀"),
        (None, 40, "assistant", "in a later segment"),
    ]
    audit_df = audit_windows(
        format_conversations(create_conversations_df(spark, rows), SMALL_BUDGET)
    )
    audits = audit_df.collect()
    assert_rows_equal([audit[:5] for audit in audits], compute_expected_digests(rows))
    assert_rows_equal(
        chat.audit_formatting(create_conversations_df(spark, rows), SMALL_BUDGET),
        audits,
    )


def test_empty_input_produces_no_windows(spark):
    assert (
        audit_windows(
            format_conversations(create_conversations_df(spark, []))
        ).collect()
        == []
    )
    assert chat.audit_formatting(create_conversations_df(spark, [])).collect() == []
