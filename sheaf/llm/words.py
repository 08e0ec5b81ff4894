"""Hashed words of Arrow text columns, computed on whole byte buffers.

A word is a maximal run of the bytes an alphabet admits. Its 64-bit hash is a
polynomial over random byte values, evaluated for all words of a slice at once
with NumPy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def alphabet(separators: str) -> np.ndarray:
    """Byte values of words: 0 for the ASCII ``separators``, A-Z as a-z."""
    values = _BYTE_VALUES.copy()
    values[65:91] = values[97:123]
    values[[ord(c) for c in separators]] = 0
    return values


#: Words between spaces, tabs and line ends.
SPACED = alphabet(" \t\n\x0b\x0c\r")
#: Words of letters, digits and everything beyond ASCII.
ALPHANUMERIC = alphabet("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


@dataclass
class Words:
    """Words of a slice in reading order; ``doc`` counts texts within the slice, positions are bytes."""

    code: np.ndarray
    begin: np.ndarray
    doc: np.ndarray
    n_docs: int

    def per_doc(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.n_docs)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, SLICE_BYTES)
_INVERSES = _powers(_INVERSE_BASE, SLICE_BYTES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the n + 1 offsets of its texts; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of at most ``size`` bytes, or one longer text, each with its first index."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def words(texts: pa.Array, values: np.ndarray) -> Words:
    """Hash every word of ``texts``; ``values`` comes from :func:`alphabet`."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), none, none, len(texts))
    powers, inverses = (_POWERS, _INVERSES) if n <= SLICE_BYTES else (_powers(_BASE, n), _powers(_INVERSE_BASE, n))
    value = values[data]
    inside = value != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] = inside[firsts]
    begin = np.flatnonzero(starts)
    if not len(begin):
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), none, none, len(texts))
    value *= powers[:n]
    code = mix(np.add.reduceat(value, begin) * inverses[begin])
    return Words(code, begin, np.searchsorted(offsets, begin, side="right") - 1, len(texts))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``[start, start + length)``, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def word_beginnings(texts: pa.Array, values: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of whole words and of their first bytes, for each of ``lengths`` that a word exceeds, and their texts."""
    found = words(texts, values)
    codes, docs = [found.code], [found.doc]
    if len(found.code):
        value = values[text_bytes(texts)[0]]
        ends = np.append(found.begin[1:], len(value))
        part, size = np.zeros(len(found.begin), np.uint64), min(max(lengths) + 1, len(value))
        powers = _powers(_BASE, size)
        alive = np.arange(len(found.begin))
        for k in range(size):
            at = found.begin[alive] + k
            alive = alive[(at < ends[alive]) & (value[np.minimum(at, len(value) - 1)] != 0)]
            if k in lengths:
                codes.append(mix(part[alive] + np.uint64(k)))
                docs.append(found.doc[alive])
            part[alive] += value[found.begin[alive] + k] * powers[k]
    return np.concatenate(codes), np.concatenate(docs)
