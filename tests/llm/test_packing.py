import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheaf.llm.packing import WordCoder, document_places, fillings, pack, packed_sequences

#: Made-up texts with contractions, marks, accents, combining letters, control and special strings.
TEXTS = [None, "", "  ", "It's WE'LL don't, 'tis.", "a.b,c.. d., e .f", "ÀÉ é ΑΣ ΑΣ. İ ß x y", "<|endoftext|> <|ENDOFTEXT|>. a<|startoftext|>b",
         "12,345.67 3rd.", "\x00 \x1f\x85\t\r\n\x0b\x0c", "日本語。テスト 👩‍👩‍👧 ́a", "word " * 3000,
         " ".join(f"{chr(c)}a{chr(c)}. {chr(c)}" for c in range(33, 700))]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_are_those_of_the_library(tokenizer_file):
    plain, coder = Tokenizer.from_file(tokenizer_file), WordCoder(tokenizer_file)
    for _ in range(2):
        assert [ids.tolist() for ids in coder.encode(pa.array(TEXTS))] == [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        WordCoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _one_by_one(lengths, capacity):
    """The packing steps on single pieces."""
    left, sequences = sorted(lengths), []
    while left:
        now = []
        for piece in reversed(list(left)):
            if piece <= capacity - sum(now):
                now.append(piece)
                left.remove(piece)
        while sum(now) < capacity:
            room = capacity - sum(now) + min(now)
            pairs = [(a + b, -a, b) for i, a in enumerate(left) for b in left[i + 1 :] if a + b <= room]
            if not pairs or max(pairs)[0] <= min(now):
                break
            _, a, b = max(pairs)
            left.append(min(now))
            now.remove(min(now))
            for piece in (-a, b):
                left.remove(piece)
                now.append(piece)
            left.sort()
        sequences.append(sum(now))
    return sorted(sequences)


def _first_fit(lengths, capacity):
    """How many sequences the longest-first rule needs, which puts each piece in the first sequence with room."""
    rooms = []
    for piece in sorted(lengths, reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= piece), len(rooms))
        rooms[at:] = [rooms[at] - piece, *rooms[at + 1 :]] if at < len(rooms) else [capacity - piece]
    return len(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_repeated_fillings_equal_single_steps(seed):
    draw = random.Random(seed)
    lengths = [draw.choice([draw.randint(1, 60), draw.randint(1, 9), 7, 33, 60]) for _ in range(150)]
    plan = fillings({n: lengths.count(n) for n in set(lengths)}, 60)
    packed = [length for times, used in plan for length, n in used.items() for _ in range(times * n)]
    assert sorted(packed) == sorted(lengths)
    fills = sorted(sum(length * n for length, n in used.items()) for times, used in plan for _ in range(times))
    assert fills == _one_by_one(lengths, 60) and max(fills) <= 60
    assert len(fills) <= _first_fit(lengths, 60)


def test_two_pieces_replace_the_smallest():
    assert fillings({6: 1, 3: 1, 2: 2}, 10) == [(1, {6: 1, 2: 2}), (1, {3: 1})]


def test_sequences_have_no_gaps(spark):
    rows = [(i % 90, 1 + i * i % 64, "x") for i in range(700)] + [(3, 64, "x")] * 300
    pieces = spark.createDataFrame(rows, "doc_id int, length int, offset string").withColumn("rank", F.lit(5))
    packed = pack(pieces, ["doc_id"], capacity=64)
    assert packed.columns == ["doc_id", "length", "rank", "sequence_id", "offset"]
    sequences = {}
    for r in packed.collect():
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert sum(map(len, sequences.values())) == len(rows)
    assert len(sequences) <= _first_fit([r[1] for r in rows], 64)
    assert pack(pieces.where("false"), ["doc_id"], capacity=64).collect() == []
    with pytest.raises(ValueError):
        pack(pieces.withColumn("length", F.lit(65)), ["doc_id"], capacity=64)


def test_sequences_hold_every_document(spark, tokenizer_file):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    plain, found = Tokenizer.from_file(tokenizer_file), {}
    for r in packed_sequences(docs, tokenizer_file, 512).collect():
        assert len(r["ids"]) == sum(r["lengths"]) <= 512
        ends = np.cumsum(r["lengths"])
        for doc, ids in zip(r["doc_ids"], np.split(r["ids"], ends[:-1]), strict=True):
            found.setdefault(doc, []).append(ids.tolist())
    for doc, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(found[doc]) == sorted(ids[at : at + 512] for at in range(0, len(ids), 512))


def test_places_of_a_table(spark, sf_small, tokenizer_file):
    places = document_places(spark, sf_small, tokenizer_file).collect()
    plain = Tokenizer.from_file(tokenizer_file)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    want = set()
    for doc, text in texts.items():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want |= {(doc, at // 4096, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())) for at in range(0, len(ids), 4096)}
    assert {tuple(r)[:5] for r in places} == want and len(places) == len(want)
    used = len({r["sequence_id"] for r in places})
    assert used <= -(-sum(r["length"] for r in places) // 4096) + 1
