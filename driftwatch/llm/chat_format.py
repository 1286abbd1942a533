"""Conversations as training windows of a limited number of tokens.

Prefix sums over the tokens of the turns choose windows that begin and end
with whole turns.  Every window repeats the system turn and a limited stretch
of the turns before it.  Repeated turns carry no loss, so that each answer of
the assistant is learned once.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.workspace import prepared

TARGET_ROLE = "assistant"
# A conversation is formatted once this many characters wait, which bounds a task's memory and leaves the windows alone.
BLOCK_CHARS = 1 << 22
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_WINDOW = pa.schema(
    [("window", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()), ("n_repeated", pa.int32()),
     ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
)


def escape(text: str) -> str:
    """Put a backslash before everything that the template could mistake for its own marks."""
    return text.replace("\\", "\\\\").replace("</turn>", "\\</turn>").replace("###", "\\###")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _parts(role: str, text: str) -> tuple[str, str, str]:
    return f"### {escape(role).replace(':', chr(92) + ':')}: ", escape(text), "</turn>\n"


def choose_windows(tokens: list[int], budget: int, history: int, system: int, before: int) -> list[tuple[int, int, int]]:
    """``(first, begin, end)`` of each window: turns from ``first`` repeat, turns from ``begin`` to ``end`` are new.

    ``before`` turns at the start were new in an earlier window.  ``system``
    tokens are kept free.  A turn that exceeds the budget alone gets a window
    of its own, whole and without history.
    """
    sums = np.concatenate([[0], np.cumsum(tokens, dtype=np.int64)])
    windows, begin = [], before
    while begin < len(tokens):
        room = budget - system
        first = int(np.searchsorted(sums, sums[begin] - min(history, max(0, room - tokens[begin]))))
        first = min(first, begin)
        end = int(np.searchsorted(sums, sums[first] + room, side="right")) - 1
        end = max(end, begin + 1)
        windows.append((first, begin, end))
        begin = end
    return windows


@functools.lru_cache(maxsize=2)
def _tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    return tokenizer


class _Conversation:
    """Turns of one conversation as they arrive, and the windows made of them."""

    def __init__(self, count_tokens, budget: int, history: int):
        self._count, self._budget, self._history = count_tokens, budget, history
        self._turns: list[tuple[str, str]] = []
        self._tokens: list[int] = []
        self._system: tuple[tuple[str, str], int] | None = None
        self._before, self._window, self._waiting = 0, 0, 0

    def add(self, role: str, text: str) -> None:
        self._turns.append((role, text))
        self._waiting += len(role) + len(text) + 1

    def full(self) -> bool:
        return self._waiting >= BLOCK_CHARS

    def windows(self, complete: bool) -> Iterator[dict]:
        """The windows that no later turn can change; all of them once the conversation is ``complete``."""
        self._waiting = 0
        self._tokens += self._count(["".join(_parts(*turn)) for turn in self._turns[len(self._tokens) :]])
        starts = self._window == 0 and self._turns[0][0] == "system"
        if starts:
            self._system = (self._turns[0], self._tokens[0])
        system = self._system[1] if self._system else 0
        spans = choose_windows(self._tokens[starts:], self._budget, self._history, system, self._before)
        if complete:
            spans, open_ = spans or [(0, 0, 0)], None
        else:
            open_ = spans.pop() if spans else None
        for first, begin, end in spans:
            turns = self._turns[starts + first : starts + end]
            repeated = begin - first
            tokens = sum(self._tokens[starts + first : starts + end])
            if self._system:
                turns, tokens = [self._system[0], *turns], tokens + system
                repeated += self._window > 0
            yield self._format(turns, repeated, tokens)
            self._window += 1
        if open_ and spans:
            # The open window goes on with the turns it has, repeated ones included.
            first, begin, _ = open_
            self._turns, self._tokens = self._turns[starts + first :], self._tokens[starts + first :]
            self._before = begin - first

    def _format(self, turns: list[tuple[str, str]], repeated: int, tokens: int) -> dict:
        text, at, loss = [], 0, []
        for i, (role, said) in enumerate(turns):
            head, body, end = _parts(role, said)
            if role == TARGET_ROLE and i >= repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            text += [head, body, end]
            at += len(head) + len(body) + len(end)
        return {"window": self._window, "text": "".join(text), "n_tokens": tokens, "n_repeated": repeated, "loss": loss}


def format_conversations(
    turns: DataFrame, tokenizer_file: str, budget: int = 1024, history: int = 256,
    id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """``conv_id``, ``window``, ``text``, ``n_tokens``, ``n_repeated`` leading turns and ``loss`` spans in characters.

    Turns are ordered by number, nulls first, then by role and text; repeated
    rows are turns of their own.  A null role or text is empty.  Rows without
    a conversation id form one conversation.
    """
    prepared(turns.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    rows = turns.select(
        F.col(id_column).alias("conv_id"), F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(content).encode_batch
        count = lambda texts: [len(e.ids) for e in encode(texts, add_special_tokens=False)]

        def flush(complete: bool = True) -> pa.RecordBatch:
            made = pa.RecordBatch.from_pylist(list(open_.windows(complete)), _WINDOW)
            ids = pa.array([current] * made.num_rows, kind)
            return pa.RecordBatch.from_arrays([ids, *made.columns], ["conv_id", *made.schema.names])

        open_, current, kind = None, None, None
        for batch in batches:
            kind = batch.schema.field(0).type
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if open_ is None or conv != current:
                    if open_ is not None:
                        yield flush()
                    open_, current = _Conversation(count, budget, history), conv
                elif open_.full():
                    yield flush(complete=False)
                open_.add(role, text)
        if open_ is not None:
            yield flush()

    schema = "window long, text string, n_tokens long, n_repeated int, loss array<struct<start: long, end: long>>"
    kind = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {kind}, {schema}")


def parse_window(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window."""
    turns, at = [], 0
    while at < len(text):
        found = _TURN.match(text, at)
        if not found:
            raise ValueError(f"no turn at character {at} of a window")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def read_conversations(windows: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and of its learned text, read from the formatted windows."""
    kind = windows.schema["conv_id"].dataType.simpleString()
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]
        kind, current, state = None, None, None

        def closed() -> pa.RecordBatch:
            n, turns, chars, loss, formatted, count = state
            values = [current, n, turns.hexdigest(), chars, loss.hexdigest(), formatted, count]
            return pa.RecordBatch.from_arrays([pa.array([v], kind if i == 0 else None) for i, v in enumerate(values)], names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    if state is not None:
                        yield closed()
                    current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, said in parse_window(row["text"])[row["n_repeated"] :]:
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in row["loss"]:
                    learned = unescape(row["text"][span["start"] : span["end"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(row["text"])
                state[5] += 1
        if state is not None:
            yield closed()

    return ordered.mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"
    )
