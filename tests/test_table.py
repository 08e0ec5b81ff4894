"""Table plumbing on small rows built here."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.operators import table as T


def test_validate_features_counts_each_rule(spark):
    nan, inf = float("nan"), float("inf")
    # Made-up model input with one bad value of each kind.
    df = spark.createDataFrame([(1.0, nan, 2.0), (None, 1.0, inf), (3.0, 2.0, -inf)], "a double, b double, c double")
    got = {(r["feature"], r["rule"]): r["rows"] for r in T.validate_features(df, ["a", "b", "c", "d"]).collect()}
    assert got == {("a", "null"): 1, ("b", "nan"): 1, ("c", "infinite"): 2, ("d", "missing_column"): None}


def test_union_results_aligns_by_name_and_dedups(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "s string, n int")
    c = spark.createDataFrame([(3,)], "n int")
    got = sorted(tuple(r) for r in T.union_results(a, b, c, distinct=True).collect())
    assert got == sorted([(1, "x"), (2, "y"), (3, None)], key=str)


def test_project_coerce_and_select_by_type(spark):
    df = spark.createDataFrame([("1", "a", 2.5), ("x", "b", None)], "s string, t string, v double")
    out = T.project(df, drop=["missing"], rename={"t": "tag"}, constants={"source": "made-up"})
    assert out.columns == ["s", "tag", "v", "source"]
    typed = T.coerce(out, {"s": "int"}, default=0)
    assert [r["s"] for r in typed.collect()] == [1, 0]
    assert T.select_by_type(typed).columns == ["s", "v"]


def test_bootstrap_interval_holds_the_mean(spark):
    rng = np.random.default_rng(1)
    rows = [(g, f"k{g}{i}", float(v)) for g in ("a", "b") for i, v in enumerate(rng.normal(g == "a", 1, 150))]
    df = spark.createDataFrame(rows, "g string, key string, y double")
    got = T.bootstrap_mean(df, ["g"], "y", "key", rounds=100).collect()
    for r in got:
        vals = np.array([v for g, _, v in rows if g == r["g"]])
        assert r["mean"] == pytest.approx(vals.mean())
        assert r["lo"] < r["mean"] < r["hi"]
        se = vals.std(ddof=1) / math.sqrt(len(vals))
        assert 2.5 * se < r["hi"] - r["lo"] < 5.5 * se


def test_registered_metrics_evaluate_in_one_pass(spark):
    T.register_metric("mae", lambda: F.avg(F.abs(F.col("y") - F.col("p"))), maximize=False)
    T.register_metric("rows", lambda: F.count(F.lit(1)))
    df = spark.createDataFrame([("m", 1.0, 0.5), ("m", 0.0, 0.5), ("n", 2.0, 2.0)], "model string, y double, p double")
    got = {(r["model"], r["metric"]): r["value"] for r in T.evaluate_metrics(df, ["mae", "rows"], ["model"]).collect()}
    assert got == {("m", "mae"): 0.5, ("m", "rows"): 2.0, ("n", "mae"): 0.0, ("n", "rows"): 1.0}


#: Made-up values that a careless CSV reader or writer changes.
ODD_VALUES = [" a ", "x,y", 'say "hi"', '"', "a\nb\r\nc", "é\tß", "\\", "NULL", "#1", "'"]


def test_csv_splits_keep_every_value(spark, scratch):
    rows = [(i, ODD_VALUES[i % 10], None if i % 7 else 0.1 * i) for i in range(100)] + [(100, None, 1e-300), (101, "", 1.0)]
    df = spark.createDataFrame(rows, "id int, s string, v double").repartition(3)
    T.write_exact_csv(df.where("id < 90"), os.path.join(scratch, "train.csv"))
    T.write_exact_csv(df.where("id >= 90").select("v", "s", "id"), os.path.join(scratch, "test.csv"))
    got = T.read_splits(spark, scratch, "id int, s string, v double", "id").collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted((i, s or None, v) for i, s, v in rows)
    roles = {role: {r["id"] for r in got if r["role"] == role} for role in ("train", "val", "test")}
    assert roles["test"] == set(range(90, 102)) and len(roles["val"]) == 5 and len(roles["train"]) == 85
    with pytest.raises(ValueError, match="lacks the columns w"):
        T.read_splits(spark, scratch, "id int, w string", "id")


def test_reshape_rows(spark):
    df = spark.createDataFrame([(list(range(6)),)], "a array<int>")
    assert df.select(T.reshape(F.col("a"), 2, 3).alias("m")).first()["m"] == [[0, 1, 2], [3, 4, 5]]
