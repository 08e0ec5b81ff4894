"""Nearest vectors by hierarchical small-world graphs, one per shard.

Vectors are dealt to shards of bounded size by a hash of their id. Each shard
builds a layered graph stored as flat neighbour arrays, every query descends
it from the top layer to the bottom, and the shards' results merge into the
nearest of all. Distances are exact on the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.session import work_dir
from sheaf.sources.sinks import write_table
from sheaf.sources.tables import read_table

SHARD_ROWS = 8192
QUERY_ROWS = 2048
LINKS = 16
BREADTH = 96


def usable(vector: Column) -> Column:
    """Whether a vector can take part: present, finite in every component, and not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


class Graph:
    """Layered neighbour graph over distinct points; row r of a layer's ``links`` holds r's neighbours, -1 past their end."""

    def __init__(self, points: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.points, self.layers = points, layers

    @classmethod
    def build(cls, points: np.ndarray, links: int = LINKS) -> Graph:
        """Each point's top layer is geometric; a layer links its points to near ones in differing directions."""
        top = np.random.default_rng(7).geometric(1 - 1 / links, len(points)) - 1
        layers = []
        for level in range(int(top.max(initial=0)) + 1):
            members = np.flatnonzero(top >= level)
            layers.append((members, cls.layer(points[members], links * (2 if level == 0 else 1))))
            if len(members) <= links:
                break
        return cls(points, layers)

    @staticmethod
    def layer(points: np.ndarray, width: int) -> np.ndarray:
        n, norms = len(points), (points**2).sum(1)
        near, chosen = min(n - 1, 3 * width), [[] for _ in range(n)]
        for at in range(0, n if near else 0, 512):
            block = points[at : at + 512]
            distance = norms - 2 * block @ points.T
            distance[np.arange(len(block)), np.arange(at, at + len(block))] = np.inf
            candidates = np.argpartition(distance, near - 1, axis=1)[:, :near]
            order = np.take_along_axis(distance, candidates, 1).argsort(axis=1, kind="stable")
            for row, ids in enumerate(np.take_along_axis(candidates, order, 1), at):
                around = points[ids]
                own = ((around - points[row]) ** 2).sum(1)
                between = norms[ids][:, None] + norms[ids] - 2 * around @ around.T
                kept: list[int] = []
                for k in range(near):
                    if not kept or (between[k, kept] > own[k]).all():
                        kept.append(k)
                        if len(kept) == width // 2:
                            break
                chosen[row] = ids[kept].tolist()
        both = [dict.fromkeys(ids) for ids in chosen]
        for row, ids in enumerate(chosen):
            for other in ids:
                if len(both[other]) < width or row == ids[0]:
                    both[other][row] = None
        out = np.full((n, max(map(len, both), default=0) or 1), -1, np.int32)
        for row, ids in enumerate(both):
            out[row, : len(ids)] = list(ids)
        return out

    def nearest(self, query: np.ndarray, breadth: int) -> np.ndarray:
        """Points near ``query``, best first, from a search that keeps ``breadth`` of them open."""
        entry = 0
        for members, links in reversed(self.layers[1:]):
            row = int(np.searchsorted(members, entry)) if entry in members else 0
            best = ((self.points[members[row]] - query) ** 2).sum()
            while True:
                around = links[row][links[row] >= 0]
                if not len(around):
                    break
                distance = ((self.points[members[around]] - query) ** 2).sum(1)
                if distance.min() >= best:
                    break
                row, best = int(around[distance.argmin()]), distance.min()
            entry = int(members[row])
        links = self.layers[0][1]
        seen = np.zeros(len(self.points), bool)
        seen[entry] = True
        start = float(((self.points[entry] - query) ** 2).sum())
        todo, kept = [(start, entry)], [(-start, entry)]
        while todo:
            distance, row = heapq.heappop(todo)
            if len(kept) >= breadth and distance > -kept[0][0]:
                break
            around = links[row]
            around = around[around >= 0]
            around = around[~seen[around]]
            seen[around] = True
            for d, other in zip(((self.points[around] - query) ** 2).sum(1).tolist(), around.tolist(), strict=True):
                if len(kept) < breadth:
                    heapq.heappush(kept, (-d, other))
                elif d < -kept[0][0]:
                    heapq.heapreplace(kept, (-d, other))
                else:
                    continue
                heapq.heappush(todo, (d, other))
        return np.array([row for _, row in sorted(kept, reverse=True)])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pc.list_flatten(column).to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1)


GRAPH = (
    "shard int, ids binary, first binary, dimension int, points binary, "
    "layers array<struct<members:binary,links:binary,width:int>>"
)
FOUND = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])


def build_shard(shard: int, vectors: pa.Table) -> dict:
    """One row of flat arrays for a shard. Equal vectors share one point that keeps all their ids in order."""
    ids, points = vectors["id"].to_numpy(), _matrix(vectors["vector"])
    distinct, point = np.unique(points, axis=0, return_inverse=True)
    order = np.lexsort((ids, point.ravel()))
    first = np.searchsorted(point.ravel()[order], np.arange(len(distinct) + 1))
    layers = Graph.build(distinct).layers
    return {
        "shard": shard, "ids": ids[order].tobytes(), "first": first.tobytes(), "dimension": points.shape[1], "points": distinct.tobytes(),
        "layers": [{"members": m.tobytes(), "links": links.tobytes(), "width": links.shape[1]} for m, links in layers],
    }


def search_shard(row: dict, queries: pa.Table, k: int, breadth: int) -> pa.Table:
    """The ``k`` nearest rows of one shard for each query, by exact distance, then id."""
    points = np.frombuffer(row["points"]).reshape(-1, row["dimension"])
    ids, first = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["first"], np.int64)
    layers = [(np.frombuffer(x["members"], np.int64), np.frombuffer(x["links"], np.int32).reshape(-1, x["width"])) for x in row["layers"]]
    graph = Graph(points, layers)
    out: dict[str, list] = {"query_id": [], "id": [], "score": []}
    for query_id, query in zip(queries["id"].to_pylist(), _matrix(queries["vector"]), strict=True):
        near = graph.nearest(query, max(breadth, k + 1))
        taken = [ids[first[p] : first[p + 1]][: k + 1] for p in near]
        found = np.concatenate(taken)
        score = np.repeat(np.sqrt(((points[near] - query) ** 2).sum(1)), [len(t) for t in taken])
        found, score = found[found != query_id], score[found != query_id]
        best = np.lexsort((found, score))[:k]
        out["query_id"] += [query_id] * len(best)
        out["id"] += found[best].tolist()
        out["score"] += score[best].tolist()
    return pa.table(out, FOUND)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS,
                    breadth: int = BREADTH) -> DataFrame:
    """The ``k`` vectors nearest to each query: query_id, rank from 1, id, score (Euclidean distance).

    Both inputs have ``id`` (bigint) and ``vector`` of one length. A query's
    own id is no candidate; equal distances go by smaller id. Rows with null
    ids or unusable vectors take no part, and of rows
    that repeat an id the one with the least vector does. Graphs are built once and written; queries visit every
    shard in blocks of bounded size, so a task holds one graph and one block.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "neighbours")
    vectors, queries = (
        d.where(F.col("id").isNotNull() & usable(F.col("vector")))
        .groupBy("id").agg(F.min(F.col("vector").cast("array<double>")).alias("vector"))
        for d in (vectors, queries)
    )
    shards, blocks = max(1, -(-vectors.count() // shard_rows)), max(1, -(-queries.count() // QUERY_ROWS))
    graph_kind = pa.schema([
        ("shard", pa.int32()), ("ids", pa.binary()), ("first", pa.binary()), ("dimension", pa.int32()), ("points", pa.binary()),
        ("layers", pa.list_(pa.struct([("members", pa.binary()), ("links", pa.binary()), ("width", pa.int32())]))),
    ])

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([build_shard(key[0].as_py(), rows)], graph_kind)

    def search(graphs: pa.Table, asked: pa.Table) -> pa.Table:
        if not graphs.num_rows or not asked.num_rows:
            return FOUND.empty_table()
        return search_shard(graphs.to_pylist()[0], asked, k, breadth)

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    graphs = write_table(vectors.select(shard, "id", "vector").groupBy("shard").applyInArrow(build, GRAPH), f"{folder}/graphs")
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block = F.pmod(F.xxhash64(F.col("id"), F.lit(1)), F.lit(blocks)).cast("int").alias("block")
    asked = queries.select(block, "id", "vector").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The nearest embeddings of each vector whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where(F.col("id") % every == 0), k).withColumnRenamed("id", "vec_id")
