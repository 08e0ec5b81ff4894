"""Vocabulary and vector inputs against plain dictionaries."""

import os

from pyspark.sql import functions as F

from sheaf.plans.network_input import INPUT_FIELDS, NUMBERS, churn_embedding_lookup, subscriber_vocab_encode
from sheaf.plans.profile import VOCAB_FIELDS, subscriber_ordinal_vocab
from sheaf.plans.subscribers import clean_table


def test_vocabulary_numbers_every_customer(spark, sf_mid, scratch):
    numbers = {(r["field"], r["value"]): r["idx"] for r in subscriber_ordinal_vocab(spark, sf_mid).collect()}
    rows = {r["customer_id"]: r for r in clean_table(spark, sf_mid).collect()}
    got = subscriber_vocab_encode(spark, sf_mid, scratch).collect()
    assert len(got) == len(rows)
    for r in got:
        own = rows[r["customer_id"]]
        assert r["categories"] == [numbers.get((f, own[f])) for f in VOCAB_FIELDS]
        assert r["continuous"] == [float(own[f] or 0) for f in NUMBERS] and r["label"] == own["churn_flag"]
    assert spark.read.parquet(os.path.join(scratch, "unseen")).columns == ["field", "value", "customers"]


def test_vectors_replace_categories(spark, sf_mid, scratch):
    table = spark.read.parquet(os.path.join(sf_mid, "category_vectors.parquet")).collect()
    vectors = {(r["field"], r["value"]): r for r in table}
    known = [f for f in INPUT_FIELDS if f not in NUMBERS]
    rows = {r["customer_id"]: r for r in clean_table(spark, sf_mid).collect()}
    got = {r["customer_id"]: r for r in churn_embedding_lookup(spark, sf_mid, scratch).collect()}
    missing = {(c, f) for c, r in rows.items() for f in known if (f, r[f]) not in vectors}
    rejects = spark.read.parquet(os.path.join(scratch, "rejects"))
    assert {tuple(r) for r in rejects.select("customer_id", F.col("field")).collect()} == missing
    assert set(got) == set(rows) - {c for c, _ in missing}
    for c, r in got.items():
        features = []
        for f in INPUT_FIELDS:
            features += [float(rows[c][f] or 0)] if f in NUMBERS else list(vectors[f, rows[c][f]]["vector"])
        assert r["features"] == features and r["category_ids"] == [vectors[f, rows[c][f]]["category_id"] for f in known]
