import random

import pytest
from pyspark.sql import functions as F

from sheaf.llm.spelling import GramIndex, gram_counts, group_variants, long_runs, near_words, text_words

SCHEMA = "word string, n bigint"


def _one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a[at:] == b[at + 1 :] or (len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def _brute(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if _one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (best if best and counts[best] >= 10 * n else None, n, len(near))

    def root(word):
        return root(out[word][0]) if out[word][0] else word

    return {w: (form, root(w), n, near, counts[form] if form else None) for w, (form, n, near) in out.items()}


def _words(letters, size, seed):
    """Made-up words of few letters, so that many are near, with edited copies and counts of every magnitude."""
    draw = random.Random(seed)
    words = {"".join(draw.choices(letters, k=draw.randint(7, 11))) for _ in range(size)}
    for word in list(words):
        at = draw.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + draw.choice(letters) + word[at:], word[:at] + draw.choice(letters) + word[at + 1 :]}
    return {w: 2 + int(10 ** draw.uniform(0, 5)) for w in words if len(w) >= 7}


@pytest.mark.parametrize("letters", ["ab", "aeinrstÿ", "abcdefghijklmnopqrstuvwxyzà×"])
def test_variants_match_all_pairs(spark, letters):
    counts = _words(letters, 150, 3)
    got = group_variants(spark.createDataFrame(list(counts.items()), SCHEMA)).collect()
    assert {r["word"]: tuple(r)[1:] for r in got} == _brute(counts)
    assert len(got) == len(counts)


def test_an_edit_leaves_enough_grams(spark):
    counts = _words("abcé", 60, 5)
    index = GramIndex(gram_counts(spark.createDataFrame(list(counts.items()), SCHEMA)))
    for word in counts:
        grams = index.grams(word)
        for at in range(len(word)):
            for edited in (word[:at] + word[at + 1 :], word[:at] + "b" + word[at + 1 :], word[:at] + "b" + word[at:]):
                left = list(index.grams(edited))
                shared = [left.remove(g) for g in grams if g in left]
                assert len(shared) >= len(grams) - index.affected(word) > 0


def test_odd_words(spark):
    rows = [(None, 5), ("", 5), ("short", 5), ("onlyonce", 1), ("repeated", 1), ("repeated", 1), ("z" * 5000, 2), ("z" * 5001, 20)]
    got = {r["word"]: tuple(r)[1:] for r in group_variants(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"repeated": (None, "repeated", 2, 0, None), "z" * 5000: ("z" * 5001, "z" * 5001, 2, 1, 20), "z" * 5001: (None, "z" * 5001, 20, 1, None)}
    assert group_variants(spark.createDataFrame([], SCHEMA)).collect() == []
    assert near_words(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße ÀÉÎÕÜ×÷ abcDEFG1hijklmn abcdefg-abcDefg\nabc"), (2, None), (3, "")], "doc_id bigint, text string")
    runs = [r["r"] for r in docs.orderBy("doc_id").select(long_runs(F.col("text")).alias("r")).collect()]
    assert runs == [["ÀÉÎÕÜ×÷", "abcdefg", "hijklmn", "abcdefg", "abcdefg"], None, []]
    assert sorted(tuple(r) for r in text_words(docs).collect()) == [(1, "abcdefg", 3), (1, "hijklmn", 1), (1, "ÀÉÎÕÜ×÷", 1)]
