"""Corpus operators against brute force on small rows that the tests build."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.llm.components import connected_components
from sheaf.llm.decontaminate import drop_contaminated, mark_contamination
from sheaf.llm.line_dedup import drop_repeated_lines, within_edits
from sheaf.llm.near_duplicates import bucket_count, drop_near_duplicates, near_duplicates, rare_postings
from sheaf.llm.neighbours import nearest_vectors
from sheaf.llm.placement import fill_table, place

DOCS = "doc_id bigint, text string"


def components(n, edges):
    label = list(range(n))
    for a, b in edges:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    return label


def test_connected_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 202), (202, 200)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)} | {201: 200, 202: 200}
    assert connected_components(spark.createDataFrame([], "u bigint, v bigint")).count() == 0


def varied(rnd, words, bases):
    text = list(rnd.choice(bases))
    for _ in range(rnd.choice([0, 0, 1, 1, 2, 3])):
        at = rnd.randrange(len(text) + 1)
        if rnd.random() < 0.5:
            text.insert(at, rnd.choice(words))
        elif at < len(text) and len(text) > 1:
            text.pop(at)
    return rnd.choice([" ", "\n", "  "]).join(text)


@pytest.mark.parametrize("task_shingles", [1 << 20, 60])
def test_near_duplicates_equal_all_pairs(spark, task_shingles):
    rnd, words = random.Random(4), [f"w{i}" for i in range(300)]
    bases = [[rnd.choice(words) for _ in range(rnd.choice([1, 3, 5, 6, 12, 40, 90]))] for _ in range(20)]
    docs = [(i * 7 % 251, varied(rnd, words, bases)) for i in range(250)] + [(900, None), (901, ""), (902, " \n")]
    sets = []
    for _, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    edges = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    label, smallest = components(len(docs), edges), {}
    for k, (doc, _) in zip(label, docs, strict=True):
        smallest[k] = min(smallest.get(k, doc), doc)
    expected = sorted((doc, len(s), smallest[k]) for (doc, _), s, k in zip(docs, sets, label, strict=True))
    given = spark.createDataFrame(docs, DOCS).withColumns({"a": F.lit(1), "n": F.lit("x"), "owner": F.lit(2)})
    assert sorted(tuple(r) for r in near_duplicates(given, task_shingles=task_shingles).collect()) == expected
    kept = drop_near_duplicates(given)
    assert kept.columns == given.columns and {r["doc_id"] for r in kept.collect()} == set(smallest.values())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rnd, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rnd.randrange(len(text) + 1)
        if rnd.random() < 0.4:
            text.insert(at, rnd.choice("abé"))
        elif at < len(text):
            text[at : at + 1] = rnd.choice(["", "a", "é"])
    return "".join(text)


@pytest.mark.parametrize("threshold, crowd", [(1, 64), (1, 2), (2, 64), (2, 6)])
def test_lines_equal_all_pairs(spark, threshold, crowd):
    rnd = random.Random(4)
    bases = ["".join(rnd.choice("abcdefgh ") for _ in range(rnd.randint(9, 16))) for _ in range(12)]
    docs = [(i, "\n".join(edited(rnd, rnd.choice(bases), rnd.choice([0, 0, 1, 2, 3])) for _ in range(rnd.randint(0, 6)))) for i in range(40)]
    docs += [(None, bases[0] + "\nxx"), (47, None), (48, "")]
    lines = sorted((-1 if i is None else i, k, line) for i, t in docs if t is not None for k, line in enumerate(t.split("\n")) if len(line) >= 8)
    gone = {(i, k) for at, (i, k, line) in enumerate(lines) if any(distance(line, other) <= threshold for _, _, other in lines[:at])}
    expected = [(i, t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (-1 if i is None else i, k) not in gone)) for i, t in docs]
    found = drop_repeated_lines(spark.createDataFrame(docs, DOCS), threshold, 8, crowd)
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(expected, key=str)


def edited_words(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rnd.randrange(len(words))
        words[at : at + 1] = rnd.choice([[], ["new"], [str(rnd.random())], [words[at], "more"]])
    return words


def test_long_lines_may_differ_in_a_twentieth_of_their_words(spark):
    rnd = random.Random(6)
    bases = [[rnd.choice("abcdefgh") * rnd.randint(1, 5) for _ in range(n)] for n in (15, 18, 19, 20, 21, 39, 40, 41, 60, 99, 150, 260, 700)] + [["to", "and", "fro,"] * 20]
    docs = []
    for i in range(15 * len(bases)):
        base = bases[i % len(bases)]
        line = " ".join(edited_words(rnd, base, rnd.choice([1, len(base) // 40, len(base) // 20, len(base) // 15])))
        docs.append((i, edited(rnd, line, 1) if len(base) <= 21 else line))

    def near(a, b):
        x, y = a.split(" "), b.split(" ")
        allowed = min(len(x), len(y)) // 20
        if not allowed:
            return abs(len(a) - len(b)) <= 1 and distance(a, b) <= 1
        return abs(len(x) - len(y)) <= min(allowed, 30) and distance(x, y) <= min(allowed, 30)

    gone = {i for i, a in docs if any(near(a, b) for j, b in docs[:i] if (i - j) % len(bases) == 0 or len(a) < 100)}
    assert 0.2 < len(gone) / len(docs) < 0.95
    found = drop_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()
    assert {r["doc_id"] for r in found if not r["text"]} == gone


def test_bit_parallel_distance_equals_the_table(spark):
    rnd = random.Random(2)
    pairs = [(a, edited(rnd, a, rnd.randint(0, 4))) for a in ("".join(rnd.choice("abé") for _ in range(rnd.randint(8, 20))) for _ in range(500))]
    rows = spark.createDataFrame(pairs, "a string, b string").withColumns(
        {"near": within_edits(F.split("a", ""), F.split("b", ""), 2), "each": within_edits(F.split("a", ""), F.split("b", ""), 1 + F.length("a") % 4)}
    ).collect()
    assert all(r["near"] == (distance(r["a"], r["b"]) <= 2) for r in rows)
    assert all(r["each"] == (distance(r["a"], r["b"]) <= 1 + len(r["a"]) % 4) for r in rows)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_contamination_equals_all_windows(spark, block_bytes):
    rnd = random.Random(3)
    text = lambda n: " ".join(rnd.choice(["a", "B", "c", "é1", "x-y"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 9, 10, 11, 25, 0])] + [(7, None)]
    docs = [(i, text(rnd.randint(0, 40))) for i in range(60)] + [(98, None), (99, items[4][1])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {(str(i), tuple(w[j : j + 10])) for i, t in items for w in [split(t)] if w for j in range(max(1, len(w) - 9))}
    expected = {}
    for doc, t in docs:
        w, hit, ids = split(t), set(), set()
        for i, v in windows:
            for j in range(len(w) - len(v) + 1):
                if tuple(w[j : j + len(v)]) == v:
                    hit |= set(range(j, j + len(v)))
                    ids.add(i)
        expected[doc] = len(w), len(hit), ids
    given, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    rows = mark_contamination(given, benchmark, "c", block_bytes=block_bytes).collect()
    assert {r["doc_id"]: (r["c"]["n_words"], r["c"]["n_hit"], {m["item_id"] for m in r["c"]["matches"]}) for r in rows} == expected
    assert {r["doc_id"] for r in drop_contaminated(given, benchmark).collect()} == {d for d, e in expected.items() if not e[1]}
    assert drop_contaminated(given, benchmark.limit(0)).count() == len(docs)


def test_nearest_vectors_recall_ties_and_odd_rows(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.normal(size=(1500, 8)).round(3)
    vectors[100:400] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (None, [1.0] * 8)]
    data = spark.createDataFrame(rows, "id bigint, vector array<double>")
    found = {}
    for r in nearest_vectors(data, data.where("id % 50 = 0"), shard_rows=400).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    hits = 0
    for query, got in found.items():
        score = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(len(score)), score)) if i != query][:10]
        hits += len(set(order) & {i for i, _ in got})
        assert np.allclose([s for _, s in got], score[[i for i, _ in got]])
    assert len(found) == 30 and hits >= 0.9 * 300
    assert [i for i, _ in found[100]] == [5, *range(101, 110)]


def test_placement_is_even_and_steady(spark):
    names = [f"s{i}" for i in range(50)]
    before, after = fill_table(names, 5003), fill_table(names[:-1], 5003)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 49)
    assert moved < 0.1 * 5003
    rows = spark.createDataFrame([(1, "old"), (1, "x"), (None, "y"), (None, "z")], "k bigint, shard string")
    placed = place(rows, F.col("k"), names, 5003).collect()
    assert len(placed) == 4 and len({r["shard"] for r in placed if r["k"] == 1}) == 1 and all(r["shard"] in names for r in placed)


def test_toxicity_learns_word_pairs(spark):
    from sheaf.llm.toxicity import drop_toxic, fit_toxicity, toxicity

    rnd, neutral = random.Random(6), [f"word{i}" for i in range(200)]
    docs, labels = [], []
    for i in range(900):
        kind = i % 4  # made up: only both marked words together are toxic
        text = rnd.sample(neutral, 12) + ["mullet"] * (kind in (1, 3)) + ["gannet"] * (kind in (2, 3))
        docs.append((i, " ".join(rnd.sample(text, len(text)))))
        labels.append((i, int(kind == 3)))
    docs += [(9000, None), (9001, "")]
    given, marks = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = fit_toxicity(given, marks.where("doc_id < 600"))
    rows = given.withColumn("score", toxicity(F.col("text"), model, spark)).where("doc_id >= 600").collect()
    right = [(r["score"] >= 0.3) == (r["doc_id"] % 4 == 3) for r in rows if r["doc_id"] < 9000]
    assert np.mean(right) > 0.95 and all(0 <= r["score"] <= 1 for r in rows)
    assert drop_toxic(given, marks.limit(0)).count() == len(docs)


def test_chat_windows_hold_every_turn_once(spark):
    from sheaf.llm.chat import chat_windows, read_back, read_turns
    from sheaf.llm.pieces import default_model

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rnd, turns = random.Random(5), []
    for conv in range(20):  # made-up chat turns
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * rnd.randint(1, 12)
        turns += [(conv, t, role, " ".join(["word</s>"] * rnd.randint(0, 30)) or None) for t, role in enumerate(roles)]
    turns.append((99, 0, None, "x " * 2000))
    given = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = chat_windows(given, default_model(), budget=300, history=60)
    rows = windows.collect()
    assert all(r["n_tokens"] <= 300 or len(list(read_turns(r["text"]))) - r["repeated"] == 1 for r in rows)
    assert all(r["text"].startswith("<<SYS>>") for r in rows if r["conv_id"] % 2 and r["conv_id"] < 99)
    for r in read_back(windows).collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == r["conv_id"]]
        target = "".join(text for role, text in own if role == "assistant")
        assert r["n_turns"] == len(own) and r["loss_chars"] == len(target)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(target.encode()).hexdigest()


def test_rare_shingles_follow_exact_counts(spark):
    rnd = np.random.default_rng(5)
    sets = [np.unique(np.append(rnd.integers(0, 1 << 63, 40, dtype=np.uint64), rnd.choice(np.arange(1, 61, dtype=np.uint64) << np.uint64(57), 160))) for _ in range(30)]
    sets += [np.unique(np.append(s[5:], rnd.integers(0, 1 << 63, 3, dtype=np.uint64))) for s in sets[:20]]
    often = dict(zip(*(x.tolist() for x in np.unique(np.concatenate(sets), return_counts=True)), strict=True))
    expected = set()
    for owner, codes in enumerate(sets):
        first = sorted(codes.tolist(), key=lambda c: (often[c], c))[: len(codes) - -(-len(codes) * 80 // 100) + 1]
        expected |= {(owner, c) for c in first if often[c] > 1}
    rows = spark.createDataFrame([(i, len(s), s.tobytes()) for i, s in enumerate(sets)], "owner bigint, n bigint, codes binary")
    found = rare_postings(rows, 80, 500).collect()
    assert expected and sorted((r["owner"], r["code"] % (1 << 64)) for r in found) == sorted(expected)


def test_counting_buckets_stay_small_in_any_corpus():
    for shingles in (0, 1 << 18, 50_000_000, 6_000_000_000):
        assert shingles / bucket_count(shingles) <= 1 << 18


def test_pieces_and_their_text_come_from_one_python_step(spark):
    from corpus_pipeline import to_pieces
    from sheaf.llm.pieces import coder, default_model

    texts = ["a plain line", None, "", "  two  spaces ", "naïve ▁ text\nwith a second line", "long " * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = to_pieces(spark, docs, "")
    assert found.columns == ["doc_id", "text", "ids"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    model = coder(default_model()).model
    for r in found.collect():
        ids = model.encode(texts[r["doc_id"]] or "")
        assert (r["ids"], r["text"]) == (ids, model.decode(ids))
    assert to_pieces(spark, docs.where("false"), "").count() == 0


def test_fitting_toxicity_needs_little_more_than_its_sample():
    from sheaf.llm.toxicity import FactorizationMachine

    rnd = np.random.default_rng(1)
    rows = [np.unique(rnd.integers(0, 20_000, 4000)).astype(np.int32) for _ in range(500)]
    labels = (np.arange(500) % 5 == 0).astype(float)
    tracemalloc.start()
    FactorizationMachine.fit(rows, labels, 1 + labels, epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * sum(r.nbytes for r in rows)
