"""Jobs without a SQL statement: brute-force versions, exact round trips, laws and quality bars."""

import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.plans import churn_features, prices, trials
from sheaf.sources.tables import read_table
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def _dir(name):
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_trials_table_matches_json_parsing(spark, folder):
    data = _dir(folder)
    got = {(r["study"], r["number"], r["source"], r["name"]): (r["value_text"], r["value_num"])
           for r in trials.trials_table(spark, data).collect()}
    want = {}
    for r in trials.upserted(spark, data).collect():
        for source, col in (("params", "params_json"), ("user_attrs", "user_attrs_json")):
            for k, v in json.loads(r[col] or "{}").items():
                num = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
                want[(r["study"], r["number"], source, k)] = (v, num)
    assert got.keys() == want.keys()
    for key, (text, num) in got.items():
        v, wnum = want[key]
        if wnum is not None:
            assert num == pytest.approx(wnum) and float(text) == pytest.approx(wnum)
        elif v is None:
            assert text is None and num is None
        elif isinstance(v, str):
            assert text == v and num is None


def test_trial_snapshot_merge_is_the_same_in_pieces(spark, sf_small, scratch):
    log = read_table(spark, sf_small, "trial_log")
    cut = log.agg(F.expr("percentile(entry_id, 0.5)")).first()[0]
    store = os.path.join(scratch, "trials")
    trials.merge_snapshots(spark, log.where(F.col("entry_id") <= cut), store)
    trials.merge_snapshots(spark, log.where(F.col("entry_id") > cut), store)
    pieces = trials.current_trials(spark.read.parquet(store)).collect()
    again = trials.current_trials(trials.merge_snapshots(spark, log, store)).collect()
    whole = trials.trial_log_upsert(spark, sf_small).collect()
    assert sorted(map(tuple, pieces), key=str) == sorted(map(tuple, whole), key=str)
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, whole), key=str)
    assert len({(r["study"], r["number"]) for r in whole}) == len(whole)


@pytest.mark.parametrize("kind", ["mlp", "boosting", "forecaster", "transformer", "kan", "forest"])
def test_sampled_params_lie_in_the_space(spark, sf_small, kind):
    space = {r["param"]: r for r in read_table(spark, sf_small, "search_space").where(F.col("study_kind") == kind).collect()}
    rows = trials.trial_sample_params(spark, sf_small, kind=kind, n=60).collect()
    again = trials.sample_params(
        read_table(spark, sf_small, "search_space").where(F.col("study_kind") == kind).repartition(3), 60
    ).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    by_trial = {}
    for r in rows:
        by_trial.setdefault(r["trial"], {})[r["param"]] = r["value"]
    assert sorted(by_trial) == list(range(60))
    for params in by_trial.values():
        for name, text in params.items():
            p = space[name]
            if p["kind"] == "categorical":
                assert text in p["choices"]
                continue
            v = float(text)
            assert p["low"] - 1e-9 <= v <= p["high"] + 1e-9
            step = p["step"] if p["step"] is not None and not math.isnan(p["step"]) else (1.0 if p["kind"] == "int" else None)
            if step:
                k = (v - p["low"]) / step
                assert abs(k - round(k)) < 1e-6
        if "n_layers" in params:
            n_layers = int(params["n_layers"])
            units = sorted(int(k.split("_")[1]) for k in params if k.startswith("units_"))
            assert units == list(range(n_layers))


def test_close_quantiles_are_within_one_percent_of_rank(spark, sf_mid):
    got = prices.tick_close_quantiles_approx(spark, sf_mid).collect()
    t = read_table(spark, sf_mid, "price_ticks").dropDuplicates(["tick_id"]).where(~F.isnan("close")).toPandas()
    for r in got:
        closes = np.sort(t.loc[t.symbol == r["symbol"], "close"].to_numpy())
        n = len(closes)
        assert r["n"] == n
        lo = np.searchsorted(closes, r["value"], side="left")
        hi = np.searchsorted(closes, r["value"], side="right")
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_spline_knots_are_sorted_and_padded(spark, sf_small):
    rows = churn_features.subscriber_spline_knots(spark, sf_small).collect()
    by = {}
    for r in rows:
        by.setdefault(r["feature"], {})[r["knot_index"]] = r["knot"]
    for knots in by.values():
        ks = [knots[i] for i in sorted(knots)]
        assert len(ks) == 5 + 1 + 2 * 3
        assert all(a <= b for a, b in zip(ks, ks[1:]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_feature_validation_counts_nulls_of_the_clean_table(spark, folder):
    from sheaf.plans import subscribers

    data = _dir(folder)
    got = {(r["feature"], r["rule"]): r["rows"] for r in subscribers.subscriber_feature_validation(spark, data).collect()}
    clean = subscribers.clean_table(spark, data).toPandas()
    for f in subscribers.NUMERIC_FIELDS:
        nulls = int(clean[f].isna().sum())
        assert got.get((f, "null"), 0) + got.get((f, "nan"), 0) == nulls
    assert all(rule in ("null", "nan", "infinite") for _, rule in got)


def test_rotating_folds_are_written_one_folder_per_fold_and_role(spark, sf_small, scratch):
    from sheaf.plans import churn_splits

    folds = churn_splits.churn_rotating_folds(spark, sf_small, out_dir=scratch).collect()
    root = os.path.join(scratch, "folds")
    written = spark.read.option("header", "true").csv(root)
    assert {"fold", "role", "customer_id", "tenure", "label"} <= set(written.columns)
    for fold in range(5):
        for role in ("train", "val", "test"):
            assert os.path.isdir(os.path.join(root, f"fold={fold}", f"role={role}"))
    got = sorted((int(r["fold"]), r["role"], r["customer_id"]) for r in written.select("fold", "role", "customer_id").collect())
    assert got == sorted((r["fold"], r["role"], r["customer_id"]) for r in folds)
    # Every customer is tested at most once across the rotations.
    tested = [r["customer_id"] for r in folds if r["role"] == "test"]
    assert len(tested) == len(set(tested))


def test_recursive_forecast_stays_finite_and_near_the_train_range(spark, sf_mid):
    from sheaf.plans import forecasting

    fc = forecasting.daily_recursive_forecast(spark, sf_mid)
    bounds = prices.daily_minmax_scale(spark, sf_mid).select("symbol", "lo", "hi").distinct()
    rows = fc.join(bounds, "symbol").collect()
    assert rows
    by_symbol = {}
    for r in rows:
        assert math.isfinite(r["forecast"])
        span = r["hi"] - r["lo"]
        assert r["lo"] - 2 * span <= r["forecast"] <= r["hi"] + 2 * span
        by_symbol.setdefault(r["symbol"], []).append(r["step"])
    assert all(sorted(s) == list(range(1, 31)) for s in by_symbol.values())


def _auc(scored, label="label", score="score"):
    from sheaf.operators import metrics as M

    return M.auc_ks(scored, []).first()["auc"]
