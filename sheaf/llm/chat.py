"""Chat conversations as token-budgeted training windows with loss masks.

Running sums of turn tokens cut a conversation into spans of whole turns.
Every window starts with the system turn, repeats a limited history before
its new turns (a system turn over half the budget is not repeated), and puts only new assistant texts under the loss mask, so each
target counts once. Control strings inside texts are escaped reversibly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.pieces import coder, default_model

#: Strings that open and close a turn of each role; other roles are named inside OTHER.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[TURN]", "[/TURN]")
_CONTROLS = [mark for pair in (*MARKS.values(), OTHER) for mark in pair]
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in _CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in _CONTROLS))
_TURN = re.compile("|".join(f"(?s:{re.escape(a)}(.*?){re.escape(b)})" for a, b in (*MARKS.values(), OTHER)))

WINDOWS = "conv_id bigint, window int, repeated int, n_tokens int, text string, loss array<struct<start:int,end:int>>"
_WINDOW = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int32()), ("repeated", pa.int32()), ("n_tokens", pa.int32()), ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, escaped ones included."""
    return _PLAIN.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn and where its text lies in it."""
    if role in MARKS:
        (left, right), head = MARKS[role], ""
    else:
        (left, right), head = OTHER, escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    body = escape(text)
    start = len(left) + len(head)
    return f"{left}{head}{body}{right}", start, start + len(body)


def read_turns(text: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn of a window; the positions are those of the escaped text."""
    roles = list(MARKS)
    for m in _TURN.finditer(text):
        k = m.lastindex
        if k <= len(roles):
            yield roles[k - 1], unescape(m[k]), m.start(k), m.end(k)
        else:
            head, _, body = m[k].partition("\n")
            role = re.sub(r"\\(.)", lambda c: "\n" if c[1] == "n" else c[1], unescape(head))
            yield role, unescape(body), m.start(k) + len(head) + 1, m.end(k)


@dataclass
class Turn:
    text: str
    start: int
    end: int
    tokens: int
    target: bool


@dataclass
class Conversation:
    """Turns not yet written, and what later windows repeat."""

    conv_id: int | None
    budget: int
    history_budget: int
    opening: Turn | None = None
    system: list[Turn] = field(default_factory=list)
    history: list[Turn] = field(default_factory=list)
    new: list[Turn] = field(default_factory=list)
    sums: list[int] = field(default_factory=lambda: [0])
    windows: int = 0

    def add(self, role: str, turn: Turn) -> Iterator[dict]:
        repeated = sum(t.tokens for t in (*self.system, *self.history))
        if self.new and repeated + self.sums[-1] + turn.tokens > self.budget:
            yield self.flush()
        if role == "system" and not self.windows and not self.new and turn.tokens <= self.budget // 2:
            self.opening = turn
        self.new.append(turn)
        self.sums.append(self.sums[-1] + turn.tokens)

    def flush(self) -> dict:
        """The window of the new turns; the last of them that fit the history budget come again in the next."""
        text, loss, tokens = [], [], 0
        at, repeats = 0, [*self.system, *self.history]
        for k, turn in enumerate((*repeats, *self.new)):
            if turn.target and k >= len(repeats):
                loss.append({"start": at + turn.start, "end": at + turn.end})
            text.append(turn.text)
            at += len(turn.text)
            tokens += turn.tokens
        row = {"conv_id": self.conv_id, "window": self.windows, "repeated": len(repeats), "n_tokens": tokens, "text": "".join(text), "loss": loss}
        self.system = [self.opening] if self.opening else []
        keep = len(self.new)
        while keep and self.sums[-1] - self.sums[keep - 1] <= self.history_budget and self.new[keep - 1] is not self.opening:
            keep -= 1
        self.history, self.new, self.sums, self.windows = self.new[keep:], [], [0], self.windows + 1
        return row


def chat_windows(turns: DataFrame, model_file: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """Windows of at most ``budget`` tokens over turns (conv_id, turn, role, text).

    Returns conv_id, window from 0, repeated (leading turns that an earlier
    window already had), n_tokens, text and loss (the code points under the
    mask). Turns go by number, then role and text; repeated rows stay. Null
    texts and roles count as empty. A turn beyond the budget keeps its whole
    text in a window of its own after what is repeated. A conversation
    streams through one task that holds one window at a time.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, current, rows = coder(model_file).model, None, []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]
            for conv_id, role, text in zip(*columns, strict=True):
                if current is None or current.conv_id != conv_id:
                    if current:
                        rows.append(current.flush())
                    current = Conversation(conv_id, budget, history)
                marked, start, end = format_turn(role or "", text or "")
                turn = Turn(marked, start, end, len(model.encode(marked)), role == "assistant")
                rows += current.add(role or "", turn)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _WINDOW)
                rows = []
        if current:
            yield pa.RecordBatch.from_pylist([current.flush()], _WINDOW)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(windows, WINDOWS)


def read_back(windows: DataFrame) -> DataFrame:
    """What a trainer sees of each conversation, parsed from its windows' texts and masks.

    Counts and digests run over the windows in order: every turn once, and all
    text under the loss mask.
    """
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    kind = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> dict:
            return {"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": masked, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

        started, rows = False, []
        for batch in batches:
            for row in batch.to_pylist():
                if not started or row["conv_id"] != conv_id:
                    if started:
                        rows.append(close())
                    started, conv_id, n, masked, chars = True, row["conv_id"], 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                chars += len(row["text"])
                for k, (role, text, _, _) in enumerate(read_turns(row["text"])):
                    if k >= row["repeated"]:
                        n += 1
                        turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                for span in row["loss"]:
                    text = unescape(row["text"][span["start"] : span["end"]])
                    masked += len(text)
                    loss.update(text.encode("utf-8", "surrogatepass"))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kind)
                rows = []
        if started:
            yield pa.RecordBatch.from_pylist([close()], kind)

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(digests, schema)


def conversation_digests(spark: SparkSession, turns: DataFrame, model_file: str | None = None) -> DataFrame:
    """Format all conversations of ``turns`` and report what their windows hold."""
    return read_back(chat_windows(turns, model_file or default_model()))
