"""SentencePiece encoding and decoding through tables of distinct chunks.

A chunk is a run of spaces with the characters up to the next space. When no
piece of the vocabulary has a whitespace marker after another character,
merges never cross a chunk's start, so the ids of a text are the ids of its
chunks in order. Each slice of texts segments every distinct chunk once and
places the ids back by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.words import ranges, slices, text_bytes
from sheaf.sources.tables import read_table

MARK = "▁"
SLICE_IDS = 1 << 18


class ChunkCoder:
    """Encodes and decodes string arrays exactly as the library does with ``model_file``.

    Raises ValueError for a model whose pieces may cross a chunk's start, or
    that rewrites texts before segmenting them.
    """

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        special = [self.model.is_control(i) or self.model.is_unknown(i) for i in range(size)]
        if any(MARK in p.lstrip(MARK) for p, s in zip(pieces, special, strict=True) if not s):
            raise ValueError("pieces of this model cross whitespace markers")
        if self.model.decode(self.model.encode("  a  b ")) != "  a  b ":
            raise ValueError("this model changes white space")
        self.lone_mark = self.model.piece_to_id(MARK)
        self.special = np.array(special)
        self.bytes = pa.array(
            [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text, without begin or end ids; null counts as empty."""
        parts = [self._encode(part) for _, part in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def _encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(pc.fill_null(texts, ""), MARK, " ")
        empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(pc.binary_join_element_wise(" ", texts, ""))
        space = data == 32
        start = space.copy()
        start[1:] &= ~space[:-1]
        start[offsets[:-1]] = True
        begin = np.flatnonzero(start)
        bounds = pa.py_buffer(np.append(begin, len(data)).astype(np.int32))
        table = pa.StringArray.from_buffers(len(begin), bounds, pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        distinct = self.model.encode([c[1:] for c in table.dictionary.to_pylist()], num_threads=1)
        distinct = [ids or [self.lone_mark] for ids in distinct]  # a marker alone, as the library drops it only from empty texts
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        ids = np.fromiter(chain.from_iterable(distinct), np.int32, int(lengths.sum()))
        chunk = table.indices.to_numpy()
        first = np.searchsorted(begin, offsets[:-1])
        size = lengths[chunk]
        size[first[empty]] = 0
        out = ids[ranges((np.cumsum(lengths) - lengths)[chunk], size)]
        ends = np.append(0, np.cumsum(size))
        return pa.ListArray.from_arrays(pa.array(ends[np.append(first, len(begin))].astype(np.int32)), pa.array(out))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Text of each id list; the library itself decodes lists with special ids or broken UTF-8."""
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        parts, at = [], 0
        while at < len(ids):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_IDS, side="right")))
            parts.append(self._decode(ids.slice(at, to - at)))
            at = to
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def _decode(self, ids: pa.Array) -> pa.Array:
        flat = ids.flatten()
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
        if not len(flat):
            return pa.array([""] * len(ids), pa.string())
        values = flat.to_numpy()
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), self.bytes.take(flat)), b"")
        odd = np.add.reduceat(np.append(self.special[values], False), offsets[:-1]) * (offsets[1:] > offsets[:-1]) > 0
        texts = []
        for i, raw in enumerate(joined.to_pylist()):
            text = None
            if not odd[i]:
                try:
                    text = raw.decode("utf-8")
                except UnicodeDecodeError:
                    text = None
            if text is None:
                texts.append(self.model.decode(values[offsets[i] : offsets[i + 1]].tolist()))
            else:
                texts.append(text.removeprefix(" "))
        return pa.array(texts, pa.string())


@lru_cache(maxsize=2)
def coder(model_file: str) -> ChunkCoder:
    """One coder per model file and Python worker."""
    return ChunkCoder(model_file)


def encode(text: Column, model_file: str) -> Column:
    """Piece ids of a text column as array<int>; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield coder(model_file).encode(batch)

    return ids_of(text)


def decode(ids: Column, model_file: str) -> Column:
    """Text of a column of piece ids; null gives an empty text."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield coder(model_file).decode(batch)

    return text_of(ids)


def encode_and_decode(text: Column, model_file: str) -> Column:
    """Struct of the ``ids`` of :func:`encode` and the ``text`` that they decode to.

    One Python worker makes both, slice by slice; two functions would keep two workers and whole batches for each task.
    """

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, part in slices(batch):
                ids = coder(model_file).encode(part)
                yield pa.StructArray.from_arrays([ids, coder(model_file).decode(ids)], ["ids", "text"])

    return coded(text)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every document and report id counts and digests of ids and decoded texts."""
    model_file = model_file or default_model()
    docs = read_table(spark, data_dir, "documents").select("doc_id", encode(F.col("text"), model_file).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), model_file), 256).alias("decoded_sha256"),
    )
