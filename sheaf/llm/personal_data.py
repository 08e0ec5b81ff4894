"""Personal data in texts: pattern matches plus spans found by a semi-Markov random field.

Patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. Where numbers run into each other a pattern takes the whole run and
fails. There a semi-Markov conditional random field scores every short
segment as a whole (shape, digit count, checksum, surroundings) and dynamic
programming picks the best boundaries and types together.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.spans import SPANS, span_digest_columns
from sheaf.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Longest entity that the field considers, in tokens and characters.
MAX_TOKENS, MAX_CHARS = 14, 40
FEATURES = 1 << 13

#: The patterns of the kinds. Anchors to run starts keep long runs linear and leave the matches as they are.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Runs of number-like characters, in which the field looks for entities.
_RUN = re.compile(r"[+(]*[0-9][\x20().0-9+-]*[0-9]")
_TOKEN = re.compile(r"[0-9]+|[^0-9]")
_DIGIT = re.compile(r"[0-9]")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the last digit of a card number checks the others."""
    values = [int(c) for c in reversed(number)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def is_card(text: str) -> bool:
    number = digits(text)
    return 12 <= len(number) <= 19 and luhn(number)


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every well-formed value, ordered by start, then kind; failing matches use up their text."""
    found, floor = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > floor and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append((start, 0, m.end()))
                floor = m.end()
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if is_ip(m[0])]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if is_card(m[0])]
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return [(KINDS[k], s, e) for s, k, e in sorted(found)]


def segments(run: str) -> list[tuple[int, int]]:
    """Candidate entities of a run: short stretches of whole tokens that begin and end well."""
    cuts = [m.span() for m in _TOKEN.finditer(run)]
    out = []
    for i, (start, _) in enumerate(cuts):
        if run[start] in "+(0123456789":
            for _, end in cuts[i : i + MAX_TOKENS]:
                if end - start > MAX_CHARS:
                    break
                if "0" <= run[end - 1] <= "9" and end - start >= 7:
                    out.append((start, end))
    return out


def features(run: str, start: int, end: int) -> list[int]:
    """Hashed traits of a segment taken whole, the same for every kind."""
    text, number = run[start:end], digits(run[start:end])
    shape = re.sub("[0-9]", "9", text)
    left, right = run[max(0, start - 1) : start], run[end : end + 1]
    traits = (
        "bias", f"shape {shape}", f"form {re.sub('9+', '9', shape)}", f"digits {len(number)}", f"plus {text[0] == '+'}",
        f"octets {text.count('.') == 3 and '..' not in text and text.replace('.', '').isdigit() and is_ip(text)}",
        f"card {text.replace(' ', '').replace('-', '').isdigit() and is_card(text)}", f"left {left}", f"right {right}",
    )
    return [zlib.crc32(t.encode()) % FEATURES for t in traits]


class SpanField:
    """Semi-Markov conditional random field over number kinds; text outside entities scores 0."""

    kinds = KINDS[1:]

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((len(self.kinds), FEATURES)) if weights is None else weights

    @classmethod
    def fit(cls, runs: list[tuple[str, list[tuple[str, int, int]]]], epochs: int = 12, rate: float = 0.5) -> SpanField:
        """Maximise the likelihood of the known entities of each run, by AdaGrad."""
        model, square = cls(), np.full((len(cls.kinds), FEATURES), 1e-2)
        lattices = []
        for run, known in runs:
            found = segments(run)
            gold = {(s, e): cls.kinds.index(k) for k, s, e in known}
            lattices.append((len(run), found, [features(run, s, e) for s, e in found], [gold.get(span, -1) for span in found]))
        for _ in range(epochs):
            for length, found, traits, gold in lattices:
                if found:
                    rows = np.array(traits)
                    gradient = -model.marginals(length, found, rows)
                    for k, kind in enumerate(gold):
                        if kind >= 0:
                            gradient[kind, k] += 1
                    kind, at = np.nonzero(np.abs(gradient) > 1e-4)
                    for c, k in zip(kind, at, strict=True):
                        step = gradient[c, k] - 1e-3 * model.weights[c, rows[k]]
                        square[c, rows[k]] += step**2
                        model.weights[c, rows[k]] += rate * step / np.sqrt(square[c, rows[k]])
        return model

    def marginals(self, length: int, found: list[tuple[int, int]], rows: np.ndarray) -> np.ndarray:
        """Probability of each (kind, segment), by forward and backward sums over positions."""
        score = self.weights[:, rows].sum(2)
        total = np.logaddexp.reduce(score, axis=0)
        forward, backward = np.full(length + 1, -np.inf), np.full(length + 1, -np.inf)
        forward[0] = backward[length] = 0
        ending, starting = {}, {}
        for k, (s, e) in enumerate(found):
            ending.setdefault(e, []).append(k)
            starting.setdefault(s, []).append(k)
        for at in range(1, length + 1):
            forward[at] = np.logaddexp.reduce([forward[at - 1], *(forward[found[k][0]] + total[k] for k in ending.get(at, ()))])
        for at in range(length - 1, -1, -1):
            backward[at] = np.logaddexp.reduce([backward[at + 1], *(backward[found[k][1]] + total[k] for k in starting.get(at, ()))])
        outside = np.array([forward[s] + backward[e] for s, e in found]) - forward[length]
        return np.exp(score + outside)

    def best(self, run: str) -> list[tuple[str, int, int]]:
        """The most likely entities of a run."""
        found = segments(run)
        if not found:
            return []
        score = self.weights[:, np.array([features(run, s, e) for s, e in found])].sum(2)
        kind, value = score.argmax(0), score.max(0)
        ending: dict[int, list[int]] = {}
        for k, (_, e) in enumerate(found):
            if value[k] > 0:
                ending.setdefault(e, []).append(k)
        top, back = [0.0] * (len(run) + 1), [-1] * (len(run) + 1)
        for at in range(1, len(run) + 1):
            top[at] = top[at - 1]
            for k in ending.get(at, ()):
                if top[found[k][0]] + value[k] > top[at]:
                    top[at], back[at] = top[found[k][0]] + value[k], k
        out, at = [], len(run)
        while at > 0:
            if back[at] < 0:
                at -= 1
            else:
                s, e = found[back[at]]
                out.append((self.kinds[kind[back[at]]], s, e))
                at = s
        return out[::-1]

    def more_spans(self, text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Entities in runs that hold text no pattern match explains."""
        out = []
        for m in _RUN.finditer(text):
            if m.end() - m.start() < 7 or any(s <= m.start() and m.end() <= e for _, s, e in base):
                continue
            for kind, s, e in self.best(m[0]):
                s, e = s + m.start(), e + m.start()
                if not any(s < other_e and other_s < e for _, other_s, other_e in base):
                    out.append((kind, s, e))
        return out


def training_runs(text: str) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Number runs of a text with the pattern matches in them; runs that no pattern can settle are left out."""
    base, out = [b for b in pattern_spans(text) if b[0] != "email"], []
    for m in _RUN.finditer(text):
        known, floor = [], 0
        for kind, s, e in base:
            if m.start() <= s and e <= m.end() and s >= floor:
                known.append((kind, s - m.start(), e - m.start()))
                floor = e
        if 7 <= m.end() - m.start() <= 80 and (known or len(digits(m[0])) <= 19):
            out.append((m[0], known))
    return out


def fit_field(docs: DataFrame, sample_docs: int = 5000, sample_runs: int = 2000) -> SpanField:
    """Fit the field on number runs of at most ``sample_docs`` documents, at most ``sample_runs`` in all.

    The sample is the documents with the smallest hashed ids; pattern matches
    are its labels.
    """
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)

    @F.arrow_udf("array<string>")
    def runs_of(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = training_runs(text.as_py() or "")
            rows.append([f"{run}\t" + " ".join(f"{k}:{s}:{e}" for k, s, e in known) for run, known in found])
        return pa.array(rows, pa.list_(pa.string()))

    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    lines = sample.select(F.explode(runs_of("text")).alias("run")).orderBy(F.xxhash64("run"), "run").limit(sample_runs).collect()
    runs = []
    for (line,) in lines:
        run, _, known = line.rpartition("\t")
        runs.append((run, [(k, int(s), int(e)) for k, s, e in (x.split(":") for x in known.split())]))
    return SpanField.fit(runs)


@lru_cache(maxsize=2)
def _field(weights: bytes) -> SpanField:
    return SpanField(np.frombuffer(weights).reshape(len(SpanField.kinds), FEATURES))


def find_personal_data(text: Column, model: SpanField) -> Column:
    """Struct of ``base`` (pattern matches) and ``every`` (with the field's additions) spans; null texts have none."""
    weights = model.weights.tobytes()

    @F.arrow_udf(f"struct<base:{SPANS},every:{SPANS}>")
    def spans_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        kind = pa.struct([("base", span), ("every", span)])
        for batch in batches:
            rows = []
            for value in batch:
                content = value.as_py() or ""
                base = pattern_spans(content)
                more = _field(weights).more_spans(content, base) if _DIGIT.search(content) else []
                every = sorted({*base, *more}, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
                rows.append({n: [{"kind": k, "start": s, "end": e} for k, s, e in spans] for n, spans in (("base", base), ("every", every))})
            yield pa.array(rows, kind)

    return spans_of(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind and a digest of pattern matches, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", find_personal_data(F.col("text"), fit_field(docs)).alias("found"))
    return found.select("doc_id", *span_digest_columns("found.base", KINDS, "found.every"))
