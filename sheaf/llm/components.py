"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.session import work_dir
from sheaf.sources.sinks import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge to another one; the root is the component's smallest node.

    ``edges`` has bigint columns u and v. Each round links the neighbours of a
    node to its smallest one, first those above the node, then those below,
    and writes the new edges; it ends when a round changes nothing. Nodes of
    any degree are fine: minima are aggregated before the shuffle.
    """
    folder = work_dir(edges.sparkSession, "components")
    now = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before, turn = None, 0
    while True:
        now = write_table(now, f"{folder}/{turn}")
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, turn = state, turn + 1
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        now = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = now.groupBy("u").agg(F.min("v").alias("m"))
        below = now.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        now = below.union(least).distinct()
