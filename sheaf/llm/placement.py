"""Shard placement from a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by its own permutation,
and the shards take turns claiming their next free slot. A key's hash modulo
the table size names a slot, so placing a row is one lookup in a table of
fixed size, shards get near-equal shares, and adding or removing a shard
moves few keys besides those it gains or loses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.sources.tables import read_table

TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Index of the shard that holds each slot. ``size`` is a prime well above the shard count."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be one to `size` distinct names")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime")
    steps = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        steps.append((int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:16]) % (size - 1) + 1))
    table, place, left = [-1] * size, [offset for offset, _ in steps], size
    while True:
        for shard, (_, skip) in enumerate(steps):
            slot = place[shard]
            while table[slot] >= 0:
                slot = (slot + skip) % size
            table[slot], place[shard] = shard, (slot + skip) % size
            left -= 1
            if not left:
                return table


def place(df: DataFrame, key: Column, shards: Sequence[str], size: int = TABLE_SIZE, out: str = "shard") -> DataFrame:
    """Add the shard name of each row's ``key``, replacing a column called ``out``.

    Equal keys share a shard; null keys share one too. The broadcast table has
    ``size`` rows whatever the data.
    """
    table = fill_table(shards, size)
    lookup = df.sparkSession.createDataFrame([(i, shards[s]) for i, s in enumerate(table)], "__slot int, __shard string")
    slot = F.pmod(F.xxhash64(key), F.lit(size)).cast("int")
    placed = df.withColumn("__slot", slot).join(F.broadcast(lookup), "__slot").drop("__slot")
    return placed.drop(out).withColumnRenamed("__shard", out)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 256) -> DataFrame:
    """Place every document on one of ``shards`` output shards by its id."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    return place(read_table(spark, data_dir, "documents").select("doc_id"), F.col("doc_id"), names)
