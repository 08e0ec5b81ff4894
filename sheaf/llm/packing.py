"""Documents packed into training sequences by best-two-fit.

A sequence is filled greedily with the longest pieces that fit. Then its
smallest piece gives way to two unpacked ones that fill the larger gap better.
Pieces of one length are interchangeable, so the plan needs only how many there
are of each: a table as long as a sequence, whatever the corpus. A filling is
repeated as long as its pieces last, which is what the steps would do one by
one. Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from collections.abc import Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheaf.llm.words import slices, text_bytes
from sheaf.operators.prefix import range_rank
from sheaf.session import work_dir
from sheaf.sources.sinks import write_table
from sheaf.sources.tables import read_table

CAPACITY = 4096
#: Id after each document.
END_ID = 1
SLICE_BYTES = 4 << 20
#: Words whose ids a Python worker keeps.
KEPT_WORDS = 400_000
#: Byte-level models write bytes without a visible Latin-1 character as the characters from 256 on.
_BYTE_CHARS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordCoder:
    """Token ids of texts, for tokenizers that split at white space and between letters and punctuation.

    Ids of distinct words are kept from text to text.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        whole, *parts = self._ids(["Ab c., \n e", "ab", "c", ".,", "e"])
        if whole != list(chain.from_iterable(parts)):
            raise ValueError("this tokenizer joins words with what stands around them")
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, word: str) -> list[int]:
        """Ids of Latin letters or marks, of which the tokenizer only changes the case before its model sees their bytes."""
        if not word:
            return []
        word = word.lower() if word.isascii() else word.lower().encode().decode("latin-1").translate(_BYTE_CHARS)
        return [token.id for token in self.model.tokenize(word)]

    def _distinct(self, chunks: list[str]) -> list[bytes]:
        """32-bit ids of each chunk."""
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        known, others = self.known, []
        for chunk in chunks:
            if chunk not in known:
                word = chunk.rstrip(".,")
                if word.isalpha() and (word.isascii() or max(word) <= "ÿ"):
                    known[chunk] = array("i", self._plain(word) + self._plain(chunk[len(word) :])).tobytes()
                else:
                    others.append(chunk)
        known.update(zip(others, (array("i", ids).tobytes() for ids in self._ids(others)), strict=True))
        return [known[chunk] for chunk in chunks]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, without special ones; null counts as empty."""
        out = []
        for _, part in slices(texts, SLICE_BYTES):
            chunks = pc.ascii_split_whitespace(pc.fill_null(part, ""))
            table = chunks.flatten().dictionary_encode()
            taken = pa.array(self._distinct(table.dictionary.to_pylist()), pa.binary()).take(table.indices)
            found, ends = text_bytes(taken)
            found = np.frombuffer(found, np.int32)
            bounds = ends[np.append(0, np.cumsum(pc.list_value_length(chunks).to_numpy()))] // 4
            out += [found[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return out


@lru_cache(maxsize=2)
def coder(tokenizer_file: str) -> WordCoder:
    """One coder per tokenizer file and Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCoder(tokenizer_file)


def token_pieces(text: Column, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> Column:
    """Ids of a text and ``end_id``, as array<array<int>>: pieces of ``capacity`` ids, of which the last may be shorter."""

    @F.arrow_udf("array<array<int>>")
    def pieces(texts: pa.Array) -> pa.Array:
        found = [np.append(ids, np.int32(end_id)) for ids in coder(tokenizer_file).encode(texts)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        counts = -(-sizes // capacity)
        lengths = np.full(int(counts.sum()), capacity, np.int64)
        lengths[np.cumsum(counts) - 1] = sizes - (counts - 1) * capacity
        ids = pa.array(np.concatenate(found) if found else np.empty(0, np.int32))
        inner = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), ids)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), inner)

    return pieces(text)


def piece_checksums(pieces: Column) -> Column:
    """Length and CRC-32 of the ids of each piece, as unsigned little-endian 32-bit numbers."""

    @F.arrow_udf("array<struct<length:int,crc32:bigint>>")
    def checksums(pieces: pa.Array) -> pa.Array:
        inner = pieces.flatten()
        ids = inner.flatten().to_numpy().astype("<u4")
        ends = np.append(0, np.cumsum(pc.list_value_length(inner).to_numpy()))
        crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        rows = pa.StructArray.from_arrays([pa.array(np.diff(ends).astype(np.int32)), pa.array(crc, pa.int64())], ["length", "crc32"])
        counts = np.append(0, np.cumsum(pc.list_value_length(pieces).to_numpy()))
        return pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), rows)

    return checksums(pieces)


def _best_pair(left: np.ndarray, room: int) -> tuple[int, int] | None:
    """Two lengths with pieces ``left`` that together fill ``room`` best."""
    have = np.flatnonzero(left[: room + 1])
    if not len(have):
        return None
    at = np.searchsorted(have, room - have, side="right") - 1
    other = have[np.maximum(at, 0)]
    single = (other == have) & (left[have] < 2)
    other = np.where(single, have[np.maximum(at - 1, 0)], other)
    usable = (at >= 0) & ~(single & (at < 1))
    if not usable.any():
        return None
    best = int(np.argmax(np.where(usable, have + other, -1)))
    return int(have[best]), int(other[best])


def fillings(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """How to pack ``counts`` pieces of each length: (sequences, pieces of each length in every one of them)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        used, room = Counter(), capacity
        while True:
            fits = np.flatnonzero(left[: room + 1])
            if not room or not len(fits):
                break
            length = int(fits[-1])
            n = min(int(left[length]), room // length)
            used[length] += n
            left[length] -= n
            room -= n * length
        while room:
            least = min(used)
            pair = _best_pair(left, room + least)
            if pair is None or sum(pair) <= least:
                break
            used[least] -= 1
            left[least] += 1
            used += Counter()  # drops a length of which no piece is left
            for length in pair:
                used[length] += 1
                left[length] -= 1
            room += least - sum(pair)
        more = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= more * n
        plan.append((more + 1, dict(used)))
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Where pieces go: length, first rank, pieces per sequence, first sequence and offset, sorted by the first two."""
    taken, sequence, rows = Counter(), 0, []
    for times, used in plan:
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += times * n
            offset += length * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def pack(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: pieces of one sequence follow each other without gaps, up to ``capacity``.

    Lengths are 1 to ``capacity``; others are an error. ``order`` should tell
    pieces apart; rows that repeat get places of their own. Columns called
    sequence_id or offset are replaced, all others stay.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(length).cast("int").alias("length"),
                         *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)])
    ranked = range_rank(rows, [f"order{i}" for i in range(len(order))], ["length"], out="rank")
    counts = {r["length"]: r["size"] for r in ranked.groupBy("length").agg(F.first("size").alias("size")).limit(capacity + 1).collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"piece lengths must be 1 to {capacity}")
    places = pieces.sparkSession.sparkContext.broadcast(_places(fillings(counts, capacity)))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        of_length, first, n, sequence, offset = places.value
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        low, high = np.searchsorted(of_length, lengths), np.searchsorted(of_length, lengths, side="right")
        while (low + 1 < high).any():  # all rows halve their range at once
            middle = (low + high) // 2
            behind = first[np.minimum(middle, len(first) - 1)] <= ranks
            inside = low + 1 < high
            low, high = np.where(inside & behind, middle, low), np.where(inside & ~behind, middle, high)
        turn = ranks - first[low]
        return pa.StructArray.from_arrays([pa.array(sequence[low] + turn // n[low]), pa.array(offset[low] + turn % n[low] * lengths)], ["sequence_id", "offset"])

    return ranked.select("row", place("length", "rank").alias("place")).select("row.*", "place.*")


def packed_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences: sequence_id, ids, and doc_ids and lengths of the pieces in them."""
    pieces = docs.select("doc_id", F.posexplode(token_pieces(F.col("text"), tokenizer_file, capacity)).alias("piece", "ids"))
    packed = pack(pieces.withColumn("length", F.size("ids")), ["doc_id", "piece"], capacity=capacity)
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    packed = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return packed.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias("lengths"))


def document_places(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", F.posexplode(piece_checksums(token_pieces(F.col("text"), tokenizer_file))).alias("piece", "found"))
    pieces = found.select("doc_id", "piece", (F.col("piece") * F.lit(CAPACITY)).cast("long").alias("start"),
                          F.col("found.length").cast("long").alias("length"), F.col("found.crc32").alias("ids_crc32"))
    return pack(write_table(pieces, work_dir(spark, "pieces")), ["doc_id", "piece"])
