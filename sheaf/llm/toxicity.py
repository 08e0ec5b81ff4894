"""Toxic texts by a factorization machine over hashed terms.

Terms are a text's words and their beginnings, hashed. The machine has a
weight and a short vector per term, and adds the products of the vectors of
terms that occur together, so that two words may count only in combination.
It is fitted on a bounded sample of labelled texts and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.words import ALPHANUMERIC, slices, word_beginnings
from sheaf.sources.tables import read_table

BEGINNINGS = (4, 5, 6, 7, 8)
SAMPLE_PER_CLASS = 4000


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Terms hashed to 31 bits and the texts they belong to, repeats included."""
    code, text = word_beginnings(texts, ALPHANUMERIC, BEGINNINGS)
    return (code >> np.uint64(33)).astype(np.int64), text


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of vector products), over the distinct known terms of a text."""

    known: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, importance: np.ndarray, n_terms: int = 1024, rank: int = 8,
            epochs: int = 30, rate: float = 0.1, decay: float = 1e-4) -> FactorizationMachine:
        """Keep the terms most associated with the label, then minimise weighted log-loss by AdaGrad.

        ``rows`` holds the distinct hashed terms of each text.
        """
        if not rows or labels.min() == labels.max():
            sure = 20.0 if len(rows) and labels[0] else -20.0
            return cls(np.zeros(1, np.int64) - 1, sure, np.zeros(1), np.zeros((1, rank)))
        # text by text, as arrays over all terms of the sample would take many times its size
        term = np.unique(np.concatenate(rows))
        share = labels @ importance / importance.sum()
        seen, positive = np.zeros(len(term)), np.zeros(len(term))
        for row, weight, label in zip(rows, importance, labels, strict=True):
            at = np.searchsorted(term, row)
            seen[at] += weight
            positive[at] += weight * label
        strength = np.abs(positive - share * seen) / np.sqrt(share * (1 - share) * seen + 1)
        chosen = np.sort(np.argsort(-strength, kind="stable")[:n_terms])
        known = [np.flatnonzero(np.isin(term[chosen], row)) for row in rows]
        code, text = np.concatenate(known), np.repeat(np.arange(len(rows)), [len(k) for k in known])
        bounds = np.searchsorted(text, np.arange(len(rows) + 1))
        random = np.random.default_rng(3)
        model = cls(term[chosen], float(np.log(share / (1 - share))), np.zeros(len(chosen)), random.normal(0, 0.01, (len(chosen), rank)))
        squares = [np.full(model.weights.shape, 1e-3), np.full(model.vectors.shape, 1e-3)]
        square_bias = 1e-3
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(order), 64):
                batch = order[at : at + 64]
                sizes = bounds[batch + 1] - bounds[batch]
                member = np.repeat(np.arange(len(batch)), sizes)
                ids = code[np.concatenate([np.arange(bounds[b], bounds[b + 1]) for b in batch])]
                score, sums = model.raw(ids, member, len(batch))
                error = (1 / (1 + np.exp(-score)) - labels[batch]) * importance[batch]
                touched, row = np.unique(ids, return_inverse=True)
                slope = np.bincount(row, error[member], len(touched)) + decay * model.weights[touched]
                pair = np.zeros((len(touched), rank))
                np.add.at(pair, row, error[member, None] * (sums[member] - model.vectors[ids]))
                pair += 10 * decay * model.vectors[touched]
                squares[0][touched] += slope**2
                squares[1][touched] += pair**2
                square_bias += error.sum() ** 2
                model.weights[touched] -= rate * slope / np.sqrt(squares[0][touched])
                model.vectors[touched] -= rate / 4 * pair / np.sqrt(squares[1][touched])
                model.bias -= rate * error.sum() / np.sqrt(square_bias)
        return model

    def raw(self, ids: np.ndarray, member: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of ``n`` texts from their known terms, and each text's summed vectors."""
        vectors = self.vectors[ids]
        sums = np.column_stack([np.bincount(member, v, n) for v in vectors.T]) if len(ids) else np.zeros((n, self.vectors.shape[1]))
        own = np.bincount(member, (vectors**2).sum(1), n)
        return self.bias + np.bincount(member, self.weights[ids], n) + ((sums**2).sum(1) - own) / 2, sums

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label for each text; a text without known terms gets the bias alone."""
        term, text = terms(texts)
        place = np.minimum(np.searchsorted(self.known, term), len(self.known) - 1)
        found = self.known[place] == term
        pairs = np.unique(text[found] * len(self.known) + place[found])
        log_odds, _ = self.raw(pairs % len(self.known), pairs // len(self.known), len(texts))
        return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _distinct_terms(texts: pa.Array) -> pa.Array:
    parts = []
    for _, part in slices(texts):
        term, text = terms(part)
        pairs = np.unique(text.astype(np.int64) << 31 | term)
        bounds = np.searchsorted(pairs >> 31, np.arange(len(part) + 1))
        parts.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array((pairs & 0x7FFFFFFF).astype(np.int32))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> FactorizationMachine:
    """Fit on at most ``per_class`` texts of either label, weighted back to the labels' shares.

    ``labels`` has doc_id and toxic (0 or 1; other rows are left out, and a
    document labelled twice counts as toxic if either says so). The sample is
    the documents with the smallest hashed ids. Without any usable label every
    score is near 0.
    """
    given = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in given.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = given.where("toxic = 0").orderBy(*order).limit(per_class).union(given.where("toxic = 1").orderBy(*order).limit(per_class))

    @F.arrow_udf("array<int>")
    def terms_of(texts: pa.Array) -> pa.Array:
        return _distinct_terms(texts)

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = texts.select("doc_id", "toxic", terms_of("text").alias("terms")).toArrow().sort_by("doc_id")
    rows = [r.values.to_numpy() if r.is_valid else np.empty(0, np.int32) for r in sample["terms"]]
    toxic = sample["toxic"].to_numpy().astype(float)
    drawn = np.bincount(toxic.astype(int), minlength=2)
    share = np.array([counts.get(c, 0) / max(1, drawn[c]) for c in (0, 1)])
    return FactorizationMachine.fit(rows, toxic, (share / share.max())[toxic.astype(int)] if len(rows) else toxic)


def toxicity(text: Column, model: FactorizationMachine, spark: SparkSession) -> Column:
    """Probability that a text is toxic; null and empty texts get the score of a text without terms."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([shared.value.score(part) for _, part in slices(batch)] or [np.empty(0)]))

    return score_of(text)


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Documents that score below ``threshold``, with their own columns."""
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity(F.col("text"), model, docs.sparkSession) < threshold)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model that has not seen the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", toxicity(F.col("text"), fit_toxicity(docs, labels), spark).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
