"""Secrets found by one automaton that runs all rules in a single byte pass.

A rule is a head and a repeated tail class. Subset construction turns all
rules into one deterministic automaton with leftmost, longest, non-overlapping
matches per rule; minimisation merges equal states, and the result is one flat
transition array. A byte costs one lookup however many rules there are. Where
a match ends, the rule's reversed automaton walks back to its start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.spans import SPANS, span_digest_columns
from sheaf.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``head`` then one or more ``tail`` bytes; matches with a shorter tail than ``min_tail`` are dropped.

    Patterns use literals, classes, groups, alternatives and repeats. A dropped
    match still uses up its text, as with ``re.finditer``.
    """

    kind: str
    head: str
    tail: str
    min_tail: int = 1


#: Values assigned to secret-looking names, cloud access keys, and long hexadecimal runs
#: (16 digits or more, 15 of them in the head so that short runs never count as matches).
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]", 12),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "[0-9a-f]{15}", "[0-9a-f]"),
)


class _Nfa:
    """Byte automaton with empty moves, built from a parsed pattern."""

    def __init__(self, pattern: str):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []
        self.start = self.state()
        self.accept = self.build(re._parser.parse(pattern), self.start, False)

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def build(self, tree, at: int, fold: bool) -> int:
        for op, arg in tree:
            name = str(op)
            if name in ("LITERAL", "IN"):
                items = [(op, arg)] if name == "LITERAL" else arg
                bytes_in: set[int] = set()
                for kind, value in items:
                    if str(kind) not in ("LITERAL", "RANGE"):
                        raise ValueError(f"{kind} is not supported in a class")
                    low, high = (value, value) if str(kind) == "LITERAL" else value
                    bytes_in |= set(range(low, high + 1))
                if fold:
                    bytes_in |= {ord(f(chr(b))) for b in bytes_in if b < 128 for f in (str.lower, str.upper)}
                if max(bytes_in) > 127:
                    raise ValueError("rules are over ASCII characters")
                to = self.state()
                self.moves[at].append((frozenset(bytes_in), to))
                at = to
            elif name == "SUBPATTERN":
                at = self.build(arg[3], at, bool(fold or arg[1] & re.IGNORECASE))
            elif name == "BRANCH":
                to = self.state()
                for option in arg[1]:
                    self.empty[self.build(option, at, fold)].append(to)
                at = to
            elif name == "MAX_REPEAT":
                low, high, part = arg
                for _ in range(low):
                    at = self.build(part, at, fold)
                to = self.state()
                self.empty[at].append(to)
                if high is re._constants.MAXREPEAT:
                    loop = self.state()
                    self.empty[at].append(loop)
                    end = self.build(part, loop, fold)
                    self.empty[end] += [loop, to]
                else:
                    for _ in range(high - low):
                        at = self.build(part, at, fold)
                        self.empty[at].append(to)
                at = to
            else:
                raise ValueError(f"{op} is not supported in a rule")
        return at

    def reversed(self) -> _Nfa:
        other = object.__new__(_Nfa)
        other.moves, other.empty = [[] for _ in self.moves], [[] for _ in self.moves]
        for a, moves in enumerate(self.moves):
            for taken, b in moves:
                other.moves[b].append((taken, a))
            for b in self.empty[a]:
                other.empty[b].append(a)
        other.start, other.accept = self.accept, self.start
        return other

    def close(self, states) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for to in self.empty[todo.pop()]:
                if to not in seen:
                    seen.add(to)
                    todo.append(to)
        return frozenset(seen)

    def step(self, states: frozenset[int], byte: int) -> frozenset[int]:
        return self.close({to for s in states for taken, to in self.moves[s] if byte in taken})


class _Search:
    """Leftmost-longest search for one rule: sets of states by where their match began, oldest first."""

    def __init__(self, nfa: _Nfa):
        self.nfa, self.first, self.known = nfa, nfa.close({nfa.start}), {}

    def matched(self, state: tuple) -> bool:
        return bool(state) and self.nfa.accept in state[0]

    def step(self, state: tuple, byte: int) -> tuple:
        if (state, byte) not in self.known:
            self.known[state, byte] = self._step(state, byte)
        return self.known[state, byte]

    def _step(self, state: tuple, byte: int) -> tuple:
        if self.matched(state):
            if grown := self.nfa.step(state[0], byte):
                if self.nfa.accept not in grown:
                    raise ValueError("a rule must match whenever it goes on after a match")
                return (grown,)
            state = ()
        out, seen = [], set()
        for states in (*state, self.first):
            if fresh := self.nfa.step(states, byte) - seen:
                out.append(fresh)
                seen |= fresh
                if self.nfa.accept in fresh:
                    if len(out) > 1:
                        raise ValueError("a rule must not complete inside an earlier open match")
                    break
        return tuple(out)


@dataclass
class Automaton:
    """``step[state + byte]`` is the next state, a multiple of 256; from ``hot`` on a rule is in a match."""

    step: list[int]
    matched: list[int]
    hot: int


def compile_rules(searches: Sequence[_Search]) -> Automaton:
    """Subset construction over all rules, then minimisation by splitting classes of states until none differ."""
    start = tuple(() for _ in searches)
    number, order, rows = {start: 0}, [start], []
    signatures: dict[tuple, int] = {}
    byte_class = np.array([signatures.setdefault(tuple(byte in taken for s in searches for moves in s.nfa.moves for taken, _ in moves), len(signatures)) for byte in range(256)])
    sample = [int(np.flatnonzero(byte_class == c)[0]) for c in range(len(signatures))]
    while len(rows) < len(order):
        row = []
        for byte in sample:
            to = tuple(s.step(part, byte) for s, part in zip(searches, order[len(rows)], strict=True))
            if to not in number:
                number[to] = len(order)
                order.append(to)
            row.append(number[to])
        rows.append(row)
    moves = np.array(rows)
    bits = np.array([sum(s.matched(part) << k for k, (s, part) in enumerate(zip(searches, state, strict=True))) for state in order])
    group = np.unique(bits, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    one = np.unique(group, return_index=True)[1]
    ranked = one[np.argsort(bits[one] > 0, kind="stable")]  # states outside matches first
    place = np.empty(len(one), int)
    place[group[ranked]] = np.arange(len(ranked))
    table = place[group[moves[ranked]]][:, byte_class] * 256
    return Automaton(table.ravel().tolist(), bits[ranked].tolist(), int((bits[ranked] == 0).sum()) * 256)


class Scanner:
    """All rules compiled once; ``find`` gives the spans of a text."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        forward = [_Nfa(f"(?:{r.head})(?:{r.tail})+") for r in rules]
        self.searches = [_Search(n) for n in forward]
        self.automaton = compile_rules(self.searches)
        self.backward = [n.reversed() for n in forward]
        self.known: list[dict] = [{} for _ in rules]
        self.heads = [re.compile(r.head.encode()) for r in rules]

    def ends(self, data: bytes) -> Iterator[tuple[int, int]]:
        """(position, bits of the rules whose match ends there), in one pass over the bytes."""
        step, matched, hot = self.automaton.step, self.automaton.matched, self.automaton.hot
        state = live = 0
        for at, byte in enumerate(data):
            state = step[state + byte]
            if state >= hot or live:
                now = matched[state >> 8]
                if over := live & ~now:
                    yield at, over
                live = now
        if live:
            yield len(data), live

    def start(self, rule: int, data: bytes, end: int, floor: int) -> int:
        """Earliest start of a match of ``rule`` that ends at ``end``, not before ``floor``."""
        nfa, known = self.backward[rule], self.known[rule]
        state, found = nfa.close({nfa.start}), end
        for at in range(end - 1, floor - 1, -1):
            key = state, data[at]
            if key not in known:
                known[key] = nfa.step(*key)
            state = known[key]
            if not state:
                break
            if nfa.accept in state:
                found = at
        return found

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, ordered by start, then rule."""
        data, floor, found = text.encode("utf-8", "surrogatepass"), [0] * len(self.rules), []
        for end, over in self.ends(data):
            for k, rule in enumerate(self.rules):
                if over >> k & 1:
                    start = self.start(k, data, end, floor[k])
                    floor[k] = end
                    if end - self.heads[k].match(data, start).end() >= rule.min_tail:
                        found.append((start, k, end))
        if len(data) != len(text):
            found = [(len(data[:s].decode(errors="replace")), k, len(data[:e].decode(errors="replace"))) for s, k, e in found]
        return [(self.rules[k].kind, s, e) for s, k, e in sorted(found)]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One compiled scanner per rule set and Python worker."""
    return Scanner(rules)


def find_secrets(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Spans of secrets in a text column: array of (kind, start, end), ends exclusive; null texts have none."""
    rules = tuple(rules)

    @F.arrow_udf(SPANS)
    def spans_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = scanner(rules).find
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find(t.as_py() or "")] for t in batch]
            yield pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return spans_of(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, the spans, and their digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    return docs.select("doc_id", *span_digest_columns("found", [r.kind for r in RULES]))
