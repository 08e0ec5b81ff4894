"""Merkle manifest of a dataset, built and proved with nested intervals.

Rows are leaves, ranked within their group. Every ``ARITY`` consecutive nodes
become their parent, up to one node per group, and the groups' nodes likewise
become the root. Each node carries the interval of leaf ranks that it covers.
An interval's bucket on the next level is where its parent's interval begins,
so one containment join per level, from the top down, gives every node its
ancestors; a parent's interval without the node's own leaves its siblings.

A proof is the list of a leaf's siblings, level by level. With it, one row can
be checked against the root without reading any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.operators.prefix import range_rank
from sheaf.session import work_dir
from sheaf.sources.sinks import write_table

ARITY = 3
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column) -> Column:
    """Hex digest of a row: every field as byte count, colon and text, or ``-`` for null."""

    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Runs of nodes that cover ``width`` leaves each, as their parents: tree, lo, hi, size, digest and nodes.

    A tree with one node left has none.
    """
    several = nodes.where(F.col("size") > width).withColumn("start", F.col("lo") - F.col("lo") % (width * ARITY))
    run = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest")))
    runs = several.groupBy("tree", "start").agg(F.first("size").alias("size"), run.alias("nodes"))
    digest = F.sha2(F.array_join("nodes.digest", ""), 256)
    return runs.select("tree", F.col("start").alias("lo"), F.element_at("nodes.hi", -1).alias("hi"), "size", digest.alias("digest"), "nodes")


def _levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The written parents of each level, from the leaves up."""
    levels, nodes, largest = [], leaves, leaves.agg(F.max("size")).first()[0] or 0
    while ARITY ** len(levels) < largest:
        nodes = write_table(_parents(nodes, ARITY ** len(levels)), f"{folder}/{len(levels)}")
        levels.append(nodes)
    return levels


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _attach(nodes: DataFrame, above: DataFrame, width: int) -> DataFrame:
    """Extend each node's proof with its siblings and the proof of the ancestor that contains it."""
    start = F.col("lo") - F.col("lo") % (width * ARITY)
    met = nodes.withColumn("start", start).join(above, ["tree", "start"]).where("lo >= above_lo and hi <= above_hi")
    before = F.filter("above_nodes", lambda n: n["hi"] <= F.col("lo"))["digest"]
    after = F.filter("above_nodes", lambda n: n["lo"] >= F.col("hi"))["digest"]
    step = F.array(F.struct(_joined(before).alias("before"), _joined(after).alias("after")))
    proof = F.concat(F.when(F.col("above_nodes").isNull(), F.array().cast(PROOF)).otherwise(step), "above_proof")
    return met.withColumn("proof", proof).drop("start", *[c for c in above.columns if c.startswith("above_")])


def _prove(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Add proof, and the columns of ``roots`` (tree, size, proof and others), to each leaf."""
    more = [c for c in roots.columns if c not in ("tree", "size", "proof")]

    def above(level: int, parents: DataFrame | None) -> DataFrame:
        """What can contain a node of ``level``: its parents, or nothing more than the tree where it is the last node."""
        last = roots.where((F.col("size") <= ARITY**level) & (F.col("size") > (ARITY**level // ARITY)))
        bounds = [F.lit(0).cast("long").alias("above_lo"), F.col("size").alias("above_hi")]
        nodes = "array<struct<lo:bigint,hi:bigint,digest:string>>"
        last = last.select("tree", F.lit(0).cast("long").alias("start"), *bounds, F.lit(None).cast(nodes).alias("above_nodes"), F.col("proof").alias("above_proof"), *more)
        if parents is None:
            return last
        named = parents.select("tree", F.col("lo").alias("start"), F.col("lo").alias("above_lo"), F.col("hi").alias("above_hi"),
                               F.col("nodes").alias("above_nodes"), F.col("proof").alias("above_proof"), *more)
        return named.union(last)

    proved = None
    for level in reversed(range(len(levels))):
        proved = _attach(levels[level].drop("digest"), above(level + 1, proved), ARITY ** (level + 1))
    return _attach(leaves, above(0, proved), 1)


def build_manifest(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows whose digest is in column ``leaf``.

    Leaves ascend by ``order``, then by digest, within each ``group``, and the
    groups ascend as well; nulls come first in both and are values like any
    other. A run of fewer than ARITY nodes, even of one, becomes a parent too;
    a lone leaf is its group's node, and a lone group's node the root. Repeated
    rows are leaves of their own. An empty table has no root and gives no rows.
    Columns called subroot, root or proof are replaced, all others stay.
    """
    out = ("subroot", "root", "proof")
    kept = [c for c in rows.columns if c not in out]
    folder = work_dir(rows.sparkSession, "manifest")
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(group).alias("group"),
                         F.col(leaf).alias("digest"), *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)])
    ranked = range_rank(packed, [*[f"order{i}" for i in range(len(order))], "digest"], ["group"], out="lo", group="tree")
    leaves = ranked.select("row", "tree", "lo", (F.col("lo") + 1).alias("hi"), "size", "digest")
    levels = _levels(leaves.drop("row"), f"{folder}/rows")

    whole = [level.where((F.col("lo") == 0) & (F.col("hi") == F.col("size"))).select("tree", "size", "digest") for level in levels]
    subroots = leaves.where("size = 1").select("tree", "size", "digest")
    for nodes in whole:
        subroots = subroots.union(nodes)
    tops = range_rank(subroots.withColumnRenamed("size", "leaves").withColumnRenamed("tree", "under"), ["under"], out="lo", group="tree")
    tops = tops.select("under", "leaves", "tree", "lo", (F.col("lo") + 1).alias("hi"), "size", "digest")
    groups = _levels(tops.drop("under", "leaves"), f"{folder}/groups")
    root = (groups[-1] if groups else tops).select("tree", "size", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("root"))
    tops = _prove(tops, groups, root)
    tops = write_table(tops.select(F.col("under").alias("tree"), F.col("leaves").alias("size"), "proof", F.col("digest").alias("subroot"), "root"), f"{folder}/subroots")
    return _prove(leaves, levels, tops).select("row.*", *out)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
