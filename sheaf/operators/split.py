"""Reproducible splits, samples and augmentations.

Every random choice is a keyed uniform of the row key, so assignments do not
depend on partitioning or row order and can be recomputed anywhere. Exact
sizes come from the distributed rank in :mod:`sheaf.operators.prefix`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.random import keyed_beta_half, keyed_uniform
from sheaf.operators.prefix import HASH_BUCKETS, hash_rank
from sheaf.session import work_dir
from sheaf.sources.sinks import write_table

#: Slots that one task cuts from a row at a time.
SLOTS_PER_PIECE = 4096


def shuffle_positions(df: DataFrame, key: str, seed=42, out: str = "position", by: Sequence[str] = ()) -> DataFrame:
    """0-based pseudo-random position of every row (a permutation of 0..n-1)."""
    return hash_rank(df, key, by=by, seed=seed, salt="shuffle", out=out)


def holdout_kfold(df: DataFrame, key: str, k: int = 5, test_frac: float = 0.25, seed=42) -> DataFrame:
    """floor(test_frac * n) rows get role 'test'; the rest 'trainval' with fold p mod k."""
    ranked = hash_rank(df, key, seed=seed, salt="holdout", out="__p", size_col="__n")
    n_test = F.floor(F.lit(float(test_frac)) * F.col("__n"))
    is_test = F.col("__p") < n_test
    return ranked.withColumn("role", F.when(is_test, "test").otherwise("trainval")).withColumn(
        "fold", F.when(~is_test, F.pmod(F.col("__p") - n_test, F.lit(k)).cast("int"))
    ).drop("__p", "__n")


def kfold(df: DataFrame, key: str, k: int = 5, seed=42) -> DataFrame:
    """fold = position mod k, so folds 0..(n mod k)-1 hold one row more."""
    ranked = hash_rank(df, key, seed=seed, salt="kfold", out="__p")
    return ranked.withColumn("fold", F.pmod(F.col("__p"), F.lit(k)).cast("int")).drop("__p")


def stratified_kfold(df: DataFrame, key: str, label: str, k: int = 5, seed=50) -> DataFrame:
    """Deal each class round-robin over the folds, continuing where the previous class stopped.

    Within a class fold sizes differ by at most one, and overall by at most one.
    """
    ranked = hash_rank(df, key, by=[label], seed=seed, salt="stratified", out="__p", size_col="__n")
    sizes = ranked.groupBy(label).agg(F.first("__n").alias("__c"))
    # One row per class: a window without partitioning over a table of classes only.
    offsets = sizes.withColumn(
        "__off", F.sum("__c").over(Window.orderBy(F.col(label).asc_nulls_first())) - F.col("__c")
    ).drop("__c")
    joined = ranked.join(offsets, ranked[label].eqNullSafe(offsets[label])).drop(offsets[label])
    return joined.withColumn("fold", F.pmod(F.col("__p") + F.col("__off"), F.lit(k)).cast("int")).drop(
        "__p", "__off", "__n"
    )


def holdout(df: DataFrame, key: str, frac: float = 0.05, seed=42, hold_role: str = "val",
            keep_role: str = "train") -> DataFrame:
    """ceil(frac * n) rows get ``hold_role``, the rest ``keep_role``."""
    ranked = hash_rank(df, key, seed=seed, salt="holdout-val", out="__p", size_col="__n")
    held = F.col("__p") < F.ceil(F.lit(float(frac)) * F.col("__n"))
    return ranked.withColumn("role", F.when(held, hold_role).otherwise(keep_role)).drop("__p", "__n")


def rotating_folds(df: DataFrame, key: str, k: int = 5, train_frac: float = 0.75, seed=42) -> DataFrame:
    """k rotating test blocks of floor(n/k); the rest, in order, splits train then validation."""
    ranked = hash_rank(df, key, seed=seed, salt="rotating", out="__p", size_col="__n")
    b = F.floor(F.col("__n") / k)
    folds = ranked.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col("fold") * b
    in_test = (F.col("__p") >= start) & (F.col("__p") < start + b)
    rest_pos = F.when(F.col("__p") < start, F.col("__p")).otherwise(F.col("__p") - b)
    n_train = F.floor(F.lit(float(train_frac)) * (F.col("__n") - b))
    role = F.when(in_test, "test").when(rest_pos < n_train, "train").otherwise("val")
    return folds.withColumn("role", role).withColumn("fold", F.col("fold").cast("int")).drop("__p", "__n")


def class_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """weight = 1 / rows of the same class; a null label is an error."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
    joined = df.join(counts, label, "left")
    return joined.withColumn(
        out,
        F.when(F.col(label).isNull(), F.raise_error(F.lit("null label in class weights"))).otherwise(
            F.lit(1.0) / F.col("__c")
        ),
    ).drop("__c")


def supplied_weights(df: DataFrame, label: str, weights: Mapping, out: str = "weight") -> DataFrame:
    """Weight of each row by its class, from a map of class to weight; a class outside the map is an error."""
    known = F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(float(w))) for c, w in weights.items()])
    missing = F.raise_error(F.concat(F.lit("no weight for class "), F.coalesce(F.col(label).cast("string"), F.lit("null"))))
    return df.withColumn(out, F.coalesce(known, missing.cast("double")))


def weighted_resample(df: DataFrame, key: str, weight: str, n: int | None = None, seed=42, keep: Sequence[str] = ()) -> DataFrame:
    """n draws (as many as there are rows by default) with replacement, each independent and in proportion to ``weight``.

    Weights become whole units, and each row gets as many consecutive numbers.
    A draw names a number at random. Numbers are cut into slots, about one per
    draw, so rows and draws meet on their slot, and a row of any weight spreads
    over its slots. Null, NaN and negative weights count as 0 and are never
    drawn; without any weight there are no draws. An infinite weight is an error.
    """
    spark, usable = df.sparkSession, (F.col(weight) > 0) & ~F.isnan(F.col(weight).cast("double"))
    rows = df.select(F.struct(key, *keep).alias("__row"), F.when(usable, F.col(weight).cast("double")).otherwise(0.0).alias("__w"),
                     F.pmod(F.xxhash64(key), F.lit(HASH_BUCKETS)).alias("__b"))
    rows = write_table(rows, work_dir(spark, "weights"))
    size, largest = rows.agg(F.count("*"), F.max("__w")).first()
    n = size if n is None else n
    if not largest or not n:
        return rows.where("false").select(F.lit(0).cast("long").alias("draw"), "__row.*")
    if largest == float("inf"):
        raise ValueError(f"{weight} is infinite in some rows")
    # the sum of all units stays below 2**62
    units = F.ceil(F.col("__w") / largest * float(1 << (61 - size.bit_length()))).cast("long")
    rows = rows.where("__w > 0").withColumn("__units", units)
    sums = rows.groupBy("__b").agg(F.sum("__units").alias("__s"))
    total = sums.agg(F.sum("__s")).first()[0]
    before = sums.select("__b", (F.sum("__s").over(Window.orderBy("__b")) - F.col("__s")).alias("__before"))
    within = F.sum("__units").over(Window.partitionBy("__b").orderBy("__row").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("__end", within).join(before, "__b").select("__row", (F.col("__before") + F.col("__end")).alias("__end"), "__units")
    width = total // n + 1
    # first long pieces, dealt out, then slots: a heavy row is never cut up by one task alone
    pieces = rows.select("__row", "__end", F.explode(F.sequence(F.col("__end") - F.col("__units"), F.col("__end") - 1, F.lit(width * SLOTS_PER_PIECE))).alias("__from"))
    pieces = pieces.withColumn("__to", F.least("__end", F.col("__from") + width * SLOTS_PER_PIECE)).repartition("__from")
    slot = lambda number: F.expr(f"{number} div {width}L")
    pieces = pieces.select("__row", "__from", "__to", F.explode(F.sequence(slot("__from"), slot("(__to - 1)"))).alias("__slot"))
    draws = spark.range(n).select(F.col("id").alias("draw"), F.least(
        F.floor(keyed_uniform(F.col("id"), seed=seed, salt="resample-draw") * total).cast("long"), F.lit(total - 1)).alias("__at"))
    drawn = draws.withColumn("__slot", slot("__at")).join(pieces, "__slot").where("__at >= __from and __at < __to")
    return drawn.select("draw", "__row.*")


def mix_rows(df: DataFrame, key: str, columns: Sequence[str] = ("features",), p: float = 0.8, seed=42) -> DataFrame:
    """Mix the arrays ``columns`` of each row with those of a random partner: x' = f x + (1 - f) y, f = Beta(.5,.5)/2 + .5.

    With probability ``p`` a row is mixed; all its columns use one factor.
    Partners are read unmixed. Adds ``mixed``, ``factor`` (1 if unmixed) and
    ``partner`` (the other row's key, null if unmixed).
    """
    ranked = hash_rank(df, key, seed=seed, salt="mix-order", out="__i", size_col="__n")
    mixed = keyed_uniform(F.col(key), seed=seed, salt="mix-p") < F.lit(float(p))
    chosen = F.floor(keyed_uniform(F.col(key), seed=seed, salt="mix-partner") * F.col("__n"))
    # unmixed rows meet themselves, so that no key holds them all
    rows = ranked.withColumns({"mixed": mixed, "__j": F.when(mixed, chosen).otherwise(F.col("__i"))})
    other = ranked.select(F.col("__i").alias("__j"), F.col(key).alias("partner"), *[F.col(c).alias(f"__{c}") for c in columns])
    rows = rows.join(other, "__j")
    factor = F.when(F.col("mixed"), keyed_beta_half(F.col(key), seed=seed, salt="mix-lambda") / 2 + 0.5).otherwise(F.lit(1.0))
    rows = rows.withColumns({"factor": factor, "partner": F.when(F.col("mixed"), F.col("partner"))})
    both = lambda c: F.zip_with(c, f"__{c}", lambda x, y: F.col("factor") * x + (1 - F.col("factor")) * y)
    rows = rows.withColumns({c: F.when(F.col("mixed"), both(c)).otherwise(F.col(c)) for c in columns})
    return rows.drop("__i", "__j", "__n", *[f"__{c}" for c in columns])


def tile_index(i: Column, width: int = 28, tile: int = 4) -> Column:
    """Tile number of flat pixel index i on a width x width grid of tile x tile tiles."""
    per_row = width // tile
    return (F.floor(i / width) / tile).cast("int") * per_row + (F.pmod(i, F.lit(width)) / tile).cast("int")


def tile_masks(df: DataFrame, key: str, pixels: str = "pixels", ratio: float = 0.5, seed=42,
               width: int = 28, tile: int = 4) -> DataFrame:
    """Hide whole tiles independently with probability ``ratio``; return mask and masked pixels."""
    n_tiles = (width // tile) ** 2
    tiles = F.transform(
        F.sequence(F.lit(0), F.lit(n_tiles - 1)),
        lambda t: (keyed_uniform(F.col(key), t, seed=seed, salt="tile-mask") < F.lit(float(ratio))).cast("int"),
    )
    # a lambda over one element holds the tiles as a value, so they are not drawn again for every pixel
    mask = F.transform(F.array(tiles), lambda drawn: F.transform(
        F.sequence(F.lit(0), F.lit(width * width - 1)), lambda i: F.element_at(drawn, tile_index(i, width, tile) + 1)))[0]
    d = df.withColumn("mask", mask)
    masked = F.zip_with(F.col(pixels), F.col("mask"), lambda p, m: F.when(m == 1, F.lit(0)).otherwise(p))
    return d.withColumn("masked_pixels", masked)


def minibatches(df: DataFrame, key: str, size: int = 64, epochs: int = 3, seed=42, drop_last: bool = False) -> DataFrame:
    """Batch number per epoch from a fresh keyed order each epoch."""
    e = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    e = e.withColumn("__k", F.concat_ws(":", F.col("epoch").cast("string"), F.col(key).cast("string")))
    ranked = hash_rank(e, "__k", by=["epoch"], seed=seed, salt="minibatch", out="__p", size_col="__n")
    out = ranked.withColumn("batch", (F.col("__p") / size).cast("int"))
    if drop_last:
        out = out.where(F.col("batch") < F.floor(F.col("__n") / size))
    return out.withColumn("epoch", F.col("epoch").cast("int")).drop("__k", "__p", "__n")
