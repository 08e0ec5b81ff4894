"""Ranks, weighted draws and mixing against brute force and their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.functions.random import python_uniform
from sheaf.operators import split as S
from sheaf.operators.prefix import hash_rank, range_rank


def test_keyed_ranks_follow_the_uniforms(spark):
    rows = [(f"k{i}", "a" if i % 3 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, g string").repartition(7)
    got = hash_rank(df, "key", ["g"], seed=1, salt="s", size_col="n", buckets=16).collect()
    for g in ("a", None):
        order = sorted((python_uniform(k, seed=1, salt="s"), k) for k, v in rows if v == g)
        mine = {r["key"]: (r["position"], r["n"]) for r in got if r["g"] == g}
        assert mine == {k: (i, len(order)) for i, (_, k) in enumerate(order)}
    assert hash_rank(df.where("false"), "key").collect() == []


def test_sorted_ranks_number_rows_and_groups(spark):
    rows = [(i * 37 % 500, g) for i in range(500) for g in ("b", None, "a") if g == "b" or i % 50 == 0]
    df = spark.createDataFrame(rows, "x int, g string").repartition(6)
    got = range_rank(df, ["x"], ["g"]).collect()
    for g in ("b", None, "a"):
        own = sorted(r["x"] for r in got if r["g"] == g)
        assert {r["x"]: (r["position"], r["size"]) for r in got if r["g"] == g} == {x: (i, len(own)) for i, x in enumerate(own)}
    numbers = {g: {r["group"] for r in got if r["g"] == g} for g in (None, "a", "b")}
    assert [len(n) for n in numbers.values()] == [1, 1, 1]
    assert sorted(numbers, key=lambda g: min(numbers[g])) == [None, "a", "b"]
    assert sorted(r["position"] for r in range_rank(df, ["x", "g"]).collect()) == list(range(len(rows)))


def test_draws_follow_the_weights(spark, monkeypatch):
    monkeypatch.setattr(S, "SLOTS_PER_PIECE", 16)
    weights = {f"c{i}": w for i, w in enumerate([5000.0, 1.0, 2.0, 3.0, 1e-9, 0.0, -1.0, float("nan"), None] + [4.0] * 500)}
    df = spark.createDataFrame(list(weights.items()), "key string, w double").repartition(5)
    drawn = S.weighted_resample(df, "key", "w", n=20_000, keep=["w"]).collect()
    assert sorted(r["draw"] for r in drawn) == list(range(20_000))
    counts = {k: 0 for k in weights}
    for r in drawn:
        counts[r["key"]] += 1
        assert r["w"] == weights[r["key"]]
    total = sum(w for w in weights.values() if w and w > 0)
    for key, w in weights.items():
        want = 20_000 * w / total if w and w > 0 else 0
        assert abs(counts[key] - want) <= 6 * np.sqrt(want) + 0.01
    again = S.weighted_resample(df.repartition(2).withColumn("w", F.col("w") * 8), "key", "w", n=20_000).collect()
    assert {(r["draw"], r["key"]) for r in again} == {(r["draw"], r["key"]) for r in drawn}
    assert S.weighted_resample(df.where("w = 0"), "key", "w").collect() == []


def test_class_weights_come_from_the_map(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1)], "key string, label int")
    assert {r["key"]: r["weight"] for r in S.supplied_weights(df, "label", {0: 1, 1: 3}).collect()} == {"a": 1.0, "b": 3.0}
    with pytest.raises(Exception, match="no weight for class 1"):
        S.supplied_weights(df, "label", {0: 1}).collect()


def test_mixed_rows_lie_between_two_rows(spark):
    rows = {f"k{i}": ([float(i), 1.0], [2.0 * i]) for i in range(900)}
    df = spark.createDataFrame([(k, *v) for k, v in rows.items()], "key string, x array<double>, y array<double>")
    mixed = S.mix_rows(df, "key", ["x", "y"]).collect()
    assert sorted(r["key"] for r in mixed) == sorted(rows)
    for r in mixed:
        (x, y), (px, py) = rows[r["key"]], rows[r["partner"] or r["key"]]
        f = r["factor"]
        assert 0.5 <= f <= 1 and (r["mixed"] or (f == 1 and r["partner"] is None))
        assert r["x"] == pytest.approx([f * a + (1 - f) * b for a, b in zip(x, px)])
        assert r["y"] == pytest.approx([f * a + (1 - f) * b for a, b in zip(y, py)])
    share = np.mean([r["mixed"] for r in mixed])
    assert abs(share - 0.8) <= 2 / np.sqrt(900)
    assert abs(np.mean([r["factor"] for r in mixed if r["mixed"]]) - 0.75) <= 1 / np.sqrt(900)
    assert len({r["partner"] for r in mixed}) > 300
