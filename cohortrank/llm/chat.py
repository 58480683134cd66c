"""Format conversations as training windows that fit a token budget.

Window boundaries come from prefix sums of per-turn token counts. Later windows repeat the system
turn and recent history as context and mask them from the loss, so every assistant turn is a
training target exactly once.

Long conversations are split into segments that are formatted in separate tasks. Segments are
assigned by the rank of the turn number, so gaps in the numbering have no effect.
"""

import hashlib
import re
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from cohortrank.functions.columns import named_columns
from cohortrank.llm.batches import (
    rows_to_batches,
    map_batches,
    batches_to_rows,
    slice_text_batches,
)
from cohortrank.llm.corpus import select_and_cast
from cohortrank.llm.tokens import BYTES_PER_CALL, Encoder, read_tokenizer
from cohortrank.operators.joins import join_lookup, join_aggregates
from cohortrank.operators.ordered import RunningAggregate, with_running_aggregates
from cohortrank.storage.workspace import checkpoint_as_parquet

SYSTEM, ASSISTANT = "system", "assistant"

# A turn is serialized as <turn>role<say>text</turn> followed by a newline.
OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"

# Escaping inserts a backslash after every backslash, and inside every delimiter and
# <|special token|>.
_ESCAPE_PATTERN = re.compile(r"\\|<(?=/?turn>|say>|\|)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(f"{OPEN}(.*?){SAY}(.*?){CLOSE}", re.DOTALL)

_MAX_TURN_NUMBER = 2**63 - 1

_WINDOW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("conv_id", "segment", "window")),
        ("text", pa.string()),
        ("n_tokens", pa.int64()),
        ("context_turns", pa.int64()),
        (
            "loss_spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
    ]
)
_AUDIT_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("n_windows", pa.int64()),
        ("max_window_tokens", pa.int64()),
    ]
)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for training windows and conversation segments.

    A window has a budget of ``max_tokens`` and repeats up to ``history_turns`` earlier turns,
    limited to ``history_tokens``. A segment spans ``segment_turns`` distinct turn numbers and
    always starts a new window.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256


class Turn(NamedTuple):
    """A turn and its serialized token count. ``carried`` marks context from an earlier segment."""

    role: str
    text: str
    tokens: int
    carried: bool = False


def escape(text: str) -> str:
    """Escape backslashes, delimiters and special tokens. Reversible with ``unescape``."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Restore the original text from the output of ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(window: str) -> list[tuple[str, str]]:
    """Parse a formatted window into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text)) for role, text in _TURN_PATTERN.findall(window)
    ]


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training windows.

    Returns the sort keys ``conv_id``, ``segment`` and ``window``, the ``text`` and its
    ``n_tokens``, the number of leading ``context_turns`` that repeat earlier turns, and the
    ``loss_spans`` of the new assistant texts as code point offsets.

    Turns are never truncated or dropped: one that does not fit alongside the system turn gets its
    own window, whose ``n_tokens`` exceeds the budget. A null role or text is treated as empty, and
    a null turn number sorts last. Rows with the same turn number, including duplicates, are all
    kept and sorted by role and text. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    short_convs, long_convs = _assign_segments(turns, budget)
    return _build_windows(short_convs.unionByName(long_convs), budget, tokenizer_path)


def audit_windows(windows: DataFrame) -> DataFrame:
    """Parse the windows and compute checksums of each conversation's turns and loss-span text.

    Matching checksums from the source confirm that nothing was lost, duplicated or corrupted.
    Hashing is sequential, so each conversation's windows stream through one task in small batches.
    """
    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "window"
    )
    return _audit_sorted_windows(sorted_windows)


def audit_formatting(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Compute ``audit_windows(format_conversations(...))`` with half the shuffle.

    Single-segment conversations are audited in the task that formats them. Only the windows of
    longer conversations need a second shuffle.
    """
    short_windows, long_windows = (
        _build_windows(df, budget, tokenizer_path)
        for df in _assign_segments(turns, budget)
    )
    return _audit_sorted_windows(short_windows).unionByName(audit_windows(long_windows))


def split_into_windows(
    turns: Iterable[Turn], budget: WindowBudget
) -> Iterator[tuple[Sequence[Turn], Sequence[Turn]]]:
    """Yield the context turns and new turns for each window of a segment."""
    history = _TurnHistory(budget)
    # A segment spans multiple chunks only if it has duplicate turn numbers.
    for chunk in batched(
        turns, 2 * max(budget.segment_turns, budget.history_turns) + 1
    ):
        history.remember(turn for turn in chunk if turn.carried)
        new_turns = [turn for turn in chunk if not turn.carried]
        prefix_sums = list(accumulate((turn.tokens for turn in new_turns), initial=0))
        start = 0
        while start < len(new_turns):
            context = history.context_for(new_turns[start])
            available_tokens = budget.max_tokens - sum(turn.tokens for turn in context)
            stop = max(
                bisect_right(prefix_sums, prefix_sums[start] + available_tokens) - 1,
                start + 1,
            )
            if stop < len(new_turns):
                # Prefer ending on an assistant turn to keep a prompt and its response together.
                assistant_ends = (
                    end
                    for end in range(stop, start, -1)
                    if new_turns[end - 1].role == ASSISTANT
                )
                stop = next(assistant_ends, stop)
            yield context, new_turns[start:stop]
            history.remember(new_turns[start:stop])
            start = stop


class _TurnHistory:
    """Tracks the first system turn and the most recent non-system turns."""

    def __init__(self, budget: WindowBudget) -> None:
        self._budget = budget
        self._system: list[Turn] = []
        self._latest: deque[Turn] = deque(maxlen=budget.history_turns)

    def remember(self, turns: Iterable[Turn]) -> None:
        for turn in turns:
            if turn.role != SYSTEM:
                self._latest.append(turn)
            elif not self._system:
                self._system.append(turn)

    def context_for(self, first_turn: Turn) -> list[Turn]:
        reserved_tokens = first_turn.tokens + sum(turn.tokens for turn in self._system)
        available_tokens = min(
            self._budget.history_tokens, self._budget.max_tokens - reserved_tokens
        )
        history = list(self._latest)
        while history and sum(turn.tokens for turn in history) > available_tokens:
            del history[0]
        return self._system + history


def _fill_nulls(turns: DataFrame) -> DataFrame:
    df = select_and_cast(
        turns, conv_id="bigint", turn="bigint", role="string", text="string"
    )
    df = df.fillna({"role": "", "text": ""})
    return df.withColumn("turn", coalesce("turn", lit(_MAX_TURN_NUMBER)))


def _assign_segments(
    turns: DataFrame, budget: WindowBudget
) -> tuple[DataFrame, DataFrame]:
    """Assign each turn a ``segment``, returning short and long conversations separately."""
    cleaned_turns = _fill_nulls(turns)
    long_ids = (
        cleaned_turns.groupBy("conv_id")
        .count()
        .filter(col("count") > budget.segment_turns)
    )
    long_ids = checkpoint_as_parquet(long_ids.select("conv_id"), "long-conversations")
    long_convs, short_convs = (
        join_lookup(cleaned_turns, long_ids, ["conv_id"], how, few_match=True)
        for how in ("left_semi", "left_anti")
    )
    single_segment = short_convs.select(
        "*", *named_columns(segment="0L", carried="false")
    )
    return single_segment, _with_context_turns(long_convs, budget)


def _build_windows(
    segments: DataFrame, budget: WindowBudget, tokenizer_path: str | None
) -> DataFrame:
    """Build each segment's windows, contiguous and sorted within one partition."""
    partitioned = segments.repartition("conv_id", "segment")
    sorted_turns = partitioned.sortWithinPartitions(
        "conv_id", "segment", "turn", "role", "text"
    )
    formatter = partial(
        _format_partition, budget=budget, tokenizer=read_tokenizer(tokenizer_path)
    )
    return map_batches(sorted_turns, formatter, _WINDOW_SCHEMA)


def _audit_sorted_windows(windows: DataFrame) -> DataFrame:
    projected = windows.select(
        "conv_id", "text", "n_tokens", "context_turns", "loss_spans"
    )
    return map_batches(projected, _audit_partition, _AUDIT_SCHEMA)


def _with_context_turns(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``segment`` and copy the required context turns into later segments."""
    ranked = _rank_turn_numbers(turns, budget.segment_turns)
    segment_starts = ranked.filter("is_start AND segment > 0")
    assignments = join_aggregates(
        ranked,
        _required_history_ranks(segment_starts, budget),
        ["conv_id", "spoken"],
        "left",
    )
    join_keys = ["conv_id", "turn"]
    segmented = join_lookup(
        turns, assignments.select(*join_keys, "segment", "needed_in"), join_keys
    )
    extra_segments = f"IF(role = '{SYSTEM}' OR needed_in IS NULL, array(), needed_in)"
    exploded = segmented.select(
        "*", *named_columns(target=f"explode(concat(array(segment), {extra_segments}))")
    )
    exploded = exploded.select(
        *turns.columns, *named_columns(segment="target", carried="target > segment")
    )

    system_turns = turns.filter(col("role") == SYSTEM).groupBy(
        *named_columns(owner="conv_id")
    )
    system_turns = system_turns.agg(
        *named_columns(first="min(struct(turn, role, text))")
    )
    system_context = segment_starts.join(
        system_turns, expr("conv_id <=> owner AND turn > first.turn")
    )
    context_columns = [
        "conv_id",
        "first.turn",
        "first.role",
        "first.text",
        "segment",
        "true AS carried",
    ]
    return exploded.unionByName(system_context.selectExpr(*context_columns))


def _rank_turn_numbers(turns: DataFrame, size: int) -> DataFrame:
    """Compute each turn number's ``segment`` and running count of non-system turns (``spoken``)."""
    turn_numbers = turns.groupBy("conv_id", "turn").agg(
        *named_columns(speaks=f"max(int(role != '{SYSTEM}'))")
    )
    running_counts = {
        "place": RunningAggregate("sum", "1"),
        "spoken": RunningAggregate("sum", "speaks"),
    }
    segment_columns = named_columns(
        segment=f"(place - 1) DIV {size:d}", is_start=f"(place - 1) % {size:d} = 0"
    )
    return with_running_aggregates(
        turn_numbers, ["conv_id"], ["turn"], **running_counts
    ).select("*", *segment_columns)


def _required_history_ranks(
    segment_starts: DataFrame, budget: WindowBudget
) -> DataFrame:
    """Map ``spoken`` ranks preceding a segment start to the segments using them (``needed_in``)."""
    latest_rank = "spoken - speaks"
    cutoff_rank = f"greatest({latest_rank} - {budget.history_turns:d}, 0)"
    ranks = (
        f"explode(array_remove(sequence({cutoff_rank}, {latest_rank}), {cutoff_rank}))"
    )
    required_ranks = segment_starts.select(
        "conv_id", "segment", *named_columns(spoken=ranks)
    )
    return required_ranks.groupBy("conv_id", "spoken").agg(
        *named_columns(needed_in="collect_list(segment)")
    )


def _format_partition(
    batches: Iterator[pa.RecordBatch], budget: WindowBudget, tokenizer: str
) -> Iterator[pa.RecordBatch]:
    segments = groupby(_count_turn_tokens(batches, Encoder(tokenizer)), itemgetter(0))
    rows = (
        (*key, window_index, *_render_window(context, new_turns))
        for key, group in segments
        for window_index, (context, new_turns) in enumerate(
            split_into_windows(map(itemgetter(1), group), budget)
        )
    )
    return rows_to_batches(rows, _WINDOW_SCHEMA, size=256)


def _count_turn_tokens(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple]:
    for batch in slice_text_batches(batches, BYTES_PER_CALL):
        keys = batches_to_rows([batch.select(["conv_id", "segment"])])
        turns = list(batches_to_rows([batch.select(["role", "text", "carried"])]))
        serialized = pa.array(
            [_turn_prefix(role) + escape(text) + CLOSE for role, text, _ in turns]
        )
        token_counts = np.diff(encoder.encode(serialized)[1]).tolist()
        for key, (role, text, carried), n_tokens in zip(keys, turns, token_counts):
            yield key, Turn(role, text, n_tokens, carried)


def _turn_prefix(role: str) -> str:
    return OPEN + escape(role) + SAY


def _render_window(context: Sequence[Turn], new_turns: Sequence[Turn]) -> tuple:
    text = ""
    loss_spans = []
    turns = [*context, *new_turns]
    for index, turn in enumerate(turns):
        text += _turn_prefix(turn.role)
        escaped_text = escape(turn.text)
        if turn.role == ASSISTANT and index >= len(context):
            loss_spans.append((len(text), len(text) + len(escaped_text)))
        text += escaped_text + CLOSE
    return text, sum(turn.tokens for turn in turns), len(context), loss_spans


def _audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(batches_to_rows(batches), itemgetter(0))
    audits = (
        (conv_id, *_audit_conversation(windows)) for conv_id, windows in conversations
    )
    return rows_to_batches(audits, _AUDIT_SCHEMA, size=4096)


def _audit_conversation(windows: Iterable[tuple]) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = max_window_tokens = 0
    for _, text, n_tokens, context_turns, loss_spans in windows:
        for role, turn_text in parse_turns(text)[context_turns:]:
            turns_digest.update(f"{role}\n{turn_text}\n".encode())
            n_turns += 1
        for span in loss_spans:
            target = unescape(text[span["start"] : span["end"]])
            loss_digest.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(text)
        n_windows += 1
        max_window_tokens = max(max_window_tokens, n_tokens)
    turns_sha256 = turns_digest.hexdigest()
    loss_sha256 = loss_digest.hexdigest()
    return (
        n_turns,
        turns_sha256,
        loss_chars,
        loss_sha256,
        formatted_chars,
        n_windows,
        max_window_tokens,
    )
