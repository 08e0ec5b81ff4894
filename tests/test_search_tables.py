"""Parameter effects against plain loops, and charge models against their laws."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from sheaf.plans import charges, churn_splits
from sheaf.plans.search_tables import kind_table, param_effects, trial_param_effects, unite_trials
from sheaf.sources.tables import read_table


def test_effects_equal_a_plain_loop(spark, sf_small):
    log, best = read_table(spark, sf_small, "trial_log").collect(), {}
    for r in log:
        key = (r["study"], r["number"])
        if key not in best or (r["saved_at"], r["entry_id"]) > (best[key]["saved_at"], best[key]["entry_id"]):
            best[key] = r
    logs = {(r["study_kind"], r["param"]) for r in read_table(spark, sf_small, "search_space").collect() if r["log"]}
    pairs = {}
    for r in best.values():
        if r["state"] != "COMPLETE":
            continue
        kind = r["study"].split("-search-")[0]
        for param, x in json.loads(r["params_json"]).items():
            for metric, y in {"value": r["value"], **json.loads(r["user_attrs_json"])}.items():
                if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not np.isnan(y):
                    pairs.setdefault((kind, param, metric), []).append((np.log10(x) if (kind, param) in logs else x, y))
    got = {(r["kind"], r["param"], r["metric"]): (r["n"], r["r"]) for r in trial_param_effects(spark, sf_small).collect()}
    assert got.keys() == pairs.keys()
    for key, values in pairs.items():
        x, y = np.array(values).T
        assert got[key][0] == len(x)
        if len(x) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0:
            assert got[key][1] is None
        else:
            assert got[key][1] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)


def test_effects_skip_what_is_no_number(spark):
    # Made-up trials with text, booleans, nulls and a parameter that cannot be logged.
    rows = [("a-search-1", i, "COMPLETE", float(i), json.dumps({"p": v, "q": 10.0**i, "c": 1}), json.dumps({"m": "1", "k": None})) for i, v in enumerate([1, "2", None, True, 5, 7])]
    trials = spark.createDataFrame([*rows, ("a-search-1", 9, "COMPLETE", 3.0, '{"q": 0}', "{}")], "study string, number int, state string, value double, params_json string, user_attrs_json string")
    space = spark.createDataFrame([("a", "q", True), ("b", "p", True)], "study_kind string, param string, log boolean")
    got = {(r["param"], r["metric"]): (r["n"], r["r"]) for r in param_effects(trials, space).collect()}
    assert got.keys() == {("p", "value"), ("q", "value"), ("c", "value")}
    assert got["q", "value"] == (6, pytest.approx(1.0)) and got["c", "value"] == (6, None) and got["p", "value"][0] == 3


def test_united_trials_ignore_order_and_repeats(spark, sf_small):
    log = read_table(spark, sf_small, "trial_log")
    forest, kan = kind_table(log, "forest"), kind_table(log, "kan")
    rows = lambda df: sorted(map(str, df.select(*sorted(df.columns)).collect()))
    assert rows(unite_trials(forest, kan)) == rows(unite_trials(kan, forest, kan))
    assert unite_trials(forest, kan, repeats=True).count() == forest.count() + kan.count()


def test_charges_are_predicted_well_for_every_test_customer(spark, sf_mid, scratch):
    scored = charges.subscriber_charge_regression(spark, sf_mid, scratch)
    test = churn_splits.assignments(spark, sf_mid).where("role = 'test'")
    assert scored.count() == 2 * test.count() == scored.select("customer_id", "target").distinct().count()
    assert scored.where(F.col("predicted").isNull() | F.isnan("predicted")).isEmpty()
    r2 = {r["target"]: r["r2"] for r in spark.read.parquet(f"{scratch}/errors").collect()}
    assert r2["monthly_charges"] > 0.9 and r2["total_charges"] > 0.7


def test_supplied_weights_set_the_shares(spark, sf_mid):
    drawn = churn_splits.churn_supplied_weight_draws(spark, sf_mid)
    customers = churn_splits.trainval(spark, sf_mid).select("churn_flag", "monthly_charges").toPandas()
    n = len(customers)
    for weighting, weights in (("class", customers.churn_flag.map({0: 1.0, 1: 3.0})), ("column", customers.monthly_charges.fillna(0))):
        rows = drawn.where(F.col("weighting") == weighting).toPandas()
        assert sorted(rows.draw) == list(range(n)) and (rows.weight > 0).all()
        assert abs(rows.churn_flag.mean() - weights[customers.churn_flag == 1].sum() / weights.sum()) <= 4 / np.sqrt(n)
