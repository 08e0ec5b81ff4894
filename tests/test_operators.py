"""Operators checked on small rows built here, against brute force and closed forms."""

import math
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.functions.special import f_upper_p, t_two_sided_p
from sheaf.operators import split as S
from sheaf.operators.metrics import auc_ks
from sheaf.operators.prefix import exact_quantiles, running_totals
from sheaf.operators.splines import bspline_basis
from sheaf.plans import prices
from sheaf.plans.trials import early_stop_points, median_prune_steps


def test_t_and_f_tails_match_closed_forms():
    t = np.array([0.0, 0.5, 1.0, 2.5, 10.0])
    # df = 1 is the Cauchy distribution, df = 2 has a closed form too.
    assert np.allclose(t_two_sided_p(t, 1.0), 1 - 2 * np.arctan(np.abs(t)) / np.pi, atol=1e-10)
    assert np.allclose(t_two_sided_p(t, 2.0), 1 - np.abs(t) / np.sqrt(t * t + 2), atol=1e-10)
    f = np.array([0.1, 1.0, 3.0, 12.0])
    for d2 in (3.0, 10.0, 40.0):
        assert np.allclose(f_upper_p(f, 2.0, d2), (1 + 2 * f / d2) ** (-d2 / 2), atol=1e-10)
        assert np.allclose(f_upper_p(f, 1.0, d2), t_two_sided_p(np.sqrt(f), d2), atol=1e-10)


def test_running_totals_split_into_buckets_match_one_window(spark):
    rng = np.random.default_rng(3)
    # Made-up rows: one hot group holding most rows, ties and a null order value.
    rows = [("hot", float(v), 1) for v in rng.integers(0, 50, 400)] + [("cold", float(v), 2) for v in range(7)]
    rows.append(("hot", None, 5))
    df = spark.createDataFrame(rows, "g string, x double, w int")
    got = running_totals(df, ["g"], "x", ["w"], target=37).select("g", "x", "cum_w", "tot_w").distinct().collect()
    for r in got:
        same = [w for g, x, w in rows if g == r["g"] and x is not None]
        upto = [w for g, x, w in rows if g == r["g"] and x is not None and x <= r["x"]]
        assert r["cum_w"] == sum(upto) and r["tot_w"] == sum(same)


def test_bucketed_results_keep_null_groups(spark):
    rng = np.random.default_rng(8)
    rows = [(g, int(y), float(s)) for g in ("a", None) for y, s in zip(rng.integers(0, 2, 200), rng.random(200).round(2))]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    for by in (["g"], []):
        one, many = (sorted(auc_ks(df, by, target=t).collect(), key=str) for t in (10**6, 50))
        assert len(one) == len(many) == (2 if by else 1)
        for a, b in zip(one, many):
            assert all(x == y or x == pytest.approx(y) for x, y in zip(a, b))
        one, many = (
            sorted(map(tuple, exact_quantiles(df, by, "score", [0.25, 0.5], target=t).collect()), key=str) for t in (10**6, 50)
        )
        assert one == many and len(one) == 2 * (2 if by else 1)


def test_median_pruning_counts_peers_without_history(spark):
    # Made-up trials: 0-4 are complete, the last of them without a history, and 5 is worse than all.
    history = [(n, step, 0.5 + 0.1 * n) for n in range(4) for step in range(3)] + [(5, 0, 0.9), (5, 1, 0.9), (6, 0, 0.1), (6, 1, 0.1)]
    h = spark.createDataFrame([("s", *r) for r in history], "study string, number bigint, step int, acc double")
    done = spark.createDataFrame([("s", n) for n in range(5)], "study string, number bigint")
    got = {r["number"]: r["prune_step"] for r in median_prune_steps(h, done, "acc").collect()}
    assert got == {0: None, 1: None, 2: None, 3: None, 5: None, 6: 0}


def test_exact_quantiles_match_numpy(spark):
    vals = [float(v) for v in np.random.default_rng(5).normal(size=301)] + [float("nan")]
    df = spark.createDataFrame([("a", v) for v in vals] + [("a", None)], "g string, x double")
    got = {r["q"]: r["value"] for r in exact_quantiles(df, ["g"], "x", [0.1, 0.25, 0.5, 0.9], target=50).collect()}
    clean = np.array([v for v in vals if not math.isnan(v)])
    for q, v in got.items():
        assert v == pytest.approx(np.quantile(clean, q), abs=1e-12)


def test_stratified_folds_are_disjoint_complete_and_balanced(spark):
    rows = [(f"c{i:04d}", int(i % 7 == 0)) for i in range(503)]
    df = spark.createDataFrame(rows, "key string, label int")
    got = S.stratified_kfold(df, "key", "label", k=5).collect()
    assert sorted(r["key"] for r in got) == sorted(k for k, _ in rows)
    for label in (0, 1):
        sizes = np.bincount([r["fold"] for r in got if r["label"] == label], minlength=5)
        assert sizes.max() - sizes.min() <= 1
    sizes = np.bincount([r["fold"] for r in got], minlength=5)
    assert sizes.max() - sizes.min() <= 1


def test_shuffle_positions_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(200)], "key string")
    a = {r["key"]: r["position"] for r in S.shuffle_positions(df, "key").collect()}
    b = {r["key"]: r["position"] for r in S.shuffle_positions(df.repartition(7), "key").collect()}
    assert a == b and sorted(a.values()) == list(range(200))


def test_bspline_basis_sums_to_one_inside_the_grid(spark):
    knots = [-1.6, -1.2, -0.8, -0.4, 0.0, 0.4, 0.8, 1.2, 1.6, 2.0, 2.4, 2.8]
    # Inside [knots[3], knots[-4]) every x is covered by order + 1 bases.
    xs = [-0.4, -0.3, 0.0, 0.55, 1.19, 1.59]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    out = df.select(F.array(*bspline_basis(F.col("x"), knots, 3)).alias("b")).collect()
    for r in out:
        assert len(r["b"]) == len(knots) - 4
        assert sum(r["b"]) == pytest.approx(1.0, abs=1e-12)
        assert min(r["b"]) >= -1e-12


def _early_stop_brute(values, patience):
    best, best_epoch, since, stop = None, None, 0, None
    for epoch, v in values:
        if not math.isnan(v) and (best is None or v < best):
            best, best_epoch, since = v, epoch, 0
        else:
            since += 1
        if since >= patience and stop is None:
            stop = epoch
    return best_epoch, best, stop


def test_early_stop_points_match_a_loop(spark):
    rng = np.random.default_rng(11)
    rows, want = [], {}
    for number in range(12):
        vals = list(np.cumsum(rng.normal(0, 1, 30)))
        if number % 4 == 0:
            vals[0] = float("nan")  # made-up diverged epoch
        hist = [(e, float(v)) for e, v in enumerate(vals)]
        rows += [("s", number, e, v) for e, v in hist]
        want[number] = _early_stop_brute(hist, 5)
    df = spark.createDataFrame(rows, "study string, number bigint, epoch int, val_loss double")
    got = {r["number"]: (r["best_epoch"], r["best_val_loss"], r["stop_epoch"])
           for r in early_stop_points(df, "val_loss", patience=5).collect()}
    assert got == want


def test_daily_ohlcv_on_made_up_bars(spark):
    day = 1_750_000_000 - 1_750_000_000 % 86400
    nan = float("nan")
    rows = [
        # tick_id, feed, symbol, ts, open, high, low, close, volume (made-up bars)
        (1, "b", "S", day + 60.0, 10.0, 12.0, 9.0, 11.0, 1.0),
        (2, "a", "S", day + 60.0, 10.5, 12.5, 9.5, 11.5, 2.0),   # same minute, smaller feed opens first
        (2, "a", "S", day + 60.0, 10.5, 12.5, 9.5, 11.5, 2.0),   # replay
        (3, "a", "S", day + 600.0, nan, nan, nan, nan, nan),     # minute without trades
        (4, "b", "S", day + 900.0, 11.0, 13.0, 8.0, 12.0, None),
        (5, "a", "S", day + 900.0, 11.2, 13.1, 8.5, 12.2, 0.0),  # same minute, larger feed closes last
        (6, "a", "T", day + 86400 + 60.0, nan, nan, nan, nan, nan),
    ]
    df = spark.createDataFrame(rows, "tick_id bigint, feed string, symbol string, ts double, open double, high double, "
                                     "low double, close double, volume double")
    got = prices.daily_ohlcv(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["open"], r["high"], r["low"], r["close"], r["volume"], r["bars"]) == (10.5, 13.1, 8.0, 12.0, 3.0, 5)


def test_tick_ingest_rerun_does_not_duplicate_days(spark, sf_small, scratch):
    first = prices.tick_ingest(spark, sf_small, out_dir=scratch).count()
    second = prices.tick_ingest(spark, sf_small, out_dir=scratch).count()
    assert first == second == prices.tick_ingest(spark, sf_small).count()
    assert os.path.isdir(os.path.join(scratch, "quarantine"))


def test_pending_runs_match_a_set_difference(spark):
    from sheaf.operators.tuning import pending_runs

    axes = [("a", ["x", "y"]), ("b", ["1", "2", "3"])]
    done = spark.createDataFrame([("s1", 1), ("s1", 2), ("s1", 5), ("s2", 6)], "sheet string, iteration int")
    got = sorted((r["sheet"], r["iteration"], r["first_pending"]) for r in pending_runs(done, done, ["sheet"], axes).collect())
    want = []
    for sheet, have in (("s1", {1, 2, 5}), ("s2", {6})):
        missing = [i for i in range(1, 7) if i not in have]
        want += [(sheet, i, int(i == missing[0])) for i in missing]
    assert got == sorted(want)


def test_tile_masks_draw_each_tile_once_per_image(spark):
    images = spark.range(0, 600, 1, 1).select(F.col("id").alias("image_id"), F.array_repeat(F.lit(7), 784).alias("pixels"))
    start = time.perf_counter()
    rows = S.tile_masks(images, "image_id").collect()
    assert time.perf_counter() - start < 15  # drawing all tiles again for each pixel takes over half a minute
    for r in rows:
        tiles = np.array(r["mask"]).reshape(7, 4, 7, 4)
        assert (tiles == tiles[:, :1, :, :1]).all() and r["masked_pixels"] == [0 if m else 7 for m in r["mask"]]
