"""Documents whose word-shingle sets are similar, joined exactly in prefix trees.

1. Texts with equal sets fall into one class.
2. Two sets with the wanted similarity must share several of their first
   shingles in any common order. Counting shared first shingles leaves the few
   sets that can have a partner at all.
3. Ordered by rarity, partners also share one of few rare shingles. These tie
   the remaining sets into small candidate groups.
4. Each group stores its ordered sets in a prefix tree. A set walks the tree
   with the overlap so far, skipping subtrees whose remaining length cannot
   reach the similarity and those already in its own component.

Steps 2 to 4 drop no pair, so the links are those of comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.components import connected_components
from sheaf.llm.words import SPACED, mix, ranges, slices, words
from sheaf.session import work_dir
from sheaf.sources.sinks import write_table
from sheaf.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
#: Shingles that a task holds at once as sets of a candidate group.
TASK_SHINGLES = 1 << 20
#: Shingles of a bucket. Counting sorts them with several columns beside, so a task needs about ten times their size.
BUCKET_SHINGLES = 1 << 18

_STEP = 0xD6E8FEB86659FD93


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and the n + 1 bounds of the texts.

    A text of fewer than ``size`` words has its whole sequence as one shingle.
    """
    found = words(texts, SPACED)
    code, doc, per_doc = found.code, found.doc, found.per_doc()
    first = np.cumsum(per_doc) - per_doc
    taken = np.minimum(per_doc, size)
    count = np.where(per_doc, per_doc - taken + 1, 0)
    at = ranges(first, count)
    owner = np.repeat(np.arange(len(texts)), count)
    padded = np.append(code, np.zeros(size, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * np.uint64(_STEP) + np.where(k < taken[owner], mix(padded[at + k] + np.uint64(k)), 0).astype(np.uint64)
    total = mix(total)
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    new = np.append(True, (total[1:] != total[:-1]) | (owner[1:] != owner[:-1]))[: len(total)]
    return total[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64))
    return total[bounds[1:]] - total[bounds[:-1]]


def set_keys(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each set."""
    return tuple(mix(_sums(mix(codes ^ np.uint64(salt)), bounds)).view(np.int64) for salt in (0, _STEP))


def least_overlap(n, percent: int):
    """Shingles that a set of ``n`` shares with any partner."""
    return -(-n * percent // 100)


def shared_needed(n):
    """How many of the first shingles partners have in common, growing with the set."""
    return 1 + n // 10


def first_shingles(n, percent: int):
    return np.minimum(n, n - least_overlap(n, percent) + shared_needed(n))


def bucket_count(shingles: int, task_shingles: int = TASK_SHINGLES) -> int:
    """Buckets that ``shingles`` are dealt into for counting."""
    return 1 + shingles // min(task_shingles, BUCKET_SHINGLES)


_POSTINGS = "bucket int, codes binary, places binary, owners binary, shared binary, known binary, counts binary"


def _postings(batches: Iterator[pa.RecordBatch], buckets: int, percent: int) -> Iterator[pa.RecordBatch]:
    """First shingles of all sets, packed per bucket. Shingles that meet within a batch are counted at once and sent once."""
    for batch in batches:
        parts = []
        for _, texts in slices(batch.column("text")):
            codes, bounds = shingle_sets(texts)
            size = np.diff(bounds)
            taken = first_shingles(size, percent)
            parts.append((codes[ranges(bounds[:-1], taken)], np.repeat(set_keys(codes, bounds)[0], taken)))
        if not parts:
            continue
        code, owner = (np.concatenate(p) for p in zip(*parts, strict=True))
        owners, place = np.unique(owner, return_inverse=True)
        order = np.lexsort((place, code))
        code, place = code[order], place[order]
        new = np.append(True, (code[1:] != code[:-1]) | (place[1:] != place[:-1]))[: len(code)]
        code, place = code[new], place[new]
        bucket = ((code >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(cuts)):
            part, who = code[cuts[b] : cuts[b + 1]], place[cuts[b] : cuts[b + 1]]
            starts = np.append(True, part[1:] != part[:-1])
            met = np.diff(np.append(np.flatnonzero(starts), len(part))) > 1
            meets = met[np.cumsum(starts) - 1]
            known, counts = np.unique(who[meets], return_counts=True)
            left, places = np.unique(who[~meets], return_inverse=True)
            rows.append({
                "bucket": int(b), "codes": part[~meets].tobytes(), "places": places.astype(np.int32).tobytes(), "owners": owners[left].tobytes(),
                "shared": part[starts][met].tobytes(), "known": owners[known].tobytes(), "counts": counts.astype(np.int64).tobytes(),
            })
        if rows:
            binary = [(c, pa.binary()) for c in ("codes", "places", "owners", "shared", "known", "counts")]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), *binary]))


def _count_shared(table: pa.Table, buckets: int) -> pa.Table:
    """How many of a bucket's first shingles each set has in common with other sets, packed by ranges of sets."""
    rows = table.to_pylist()
    read = lambda name, kind: [np.frombuffer(r[name], kind) for r in rows]
    single = np.concatenate(read("codes", np.uint64))
    owner = np.concatenate([o[p] for o, p in zip(read("owners", np.int64), read("places", np.int32), strict=True)])
    met = np.concatenate(read("shared", np.uint64))
    order = np.lexsort((owner, single))
    single, owner = single[order], owner[order]
    starts = np.append(True, single[1:] != single[:-1])[: len(single)]
    group = np.cumsum(starts) - 1
    others = np.append(False, (single[1:] == single[:-1]) & (owner[1:] != owner[:-1]))[: len(single)]
    several = np.bincount(group, others, minlength=int(starts.sum())) > 0
    shared = several[group] | np.isin(single, met) if len(single) else several
    owners, place = np.unique(np.concatenate([owner[shared], *read("known", np.int64)]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([np.ones(int(shared.sum())), *read("counts", np.int64)]), len(owners))
    part = ((owners >> 32) + (1 << 31)) * buckets >> 32  # owners are sorted, so parts are too
    cuts = np.searchsorted(part, np.arange(buckets + 1))
    out = [
        {"part": int(k), "owners": owners[cuts[k] : cuts[k + 1]].tobytes(), "counts": counts[cuts[k] : cuts[k + 1]].astype(np.int64).tobytes()}
        for k in np.flatnonzero(np.diff(cuts))
    ]
    return pa.Table.from_pylist(out, pa.schema([("part", pa.int32()), ("owners", pa.binary()), ("counts", pa.binary())]))


def _add_counts(table: pa.Table) -> pa.Table:
    owners, counts = (np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table[c]]) for c in ("owners", "counts"))
    owners, place = np.unique(owners, return_inverse=True)
    shared = np.bincount(place, counts, len(owners)).astype(np.int64)
    return pa.table({"a": owners, "shared": shared}, pa.schema([("a", pa.int64()), ("shared", pa.int64())]))


def set_columns(text: Column) -> Column:
    """Struct of n (distinct shingles) and the two set hashes a and b."""

    @F.arrow_udf("struct<n:bigint,a:bigint,b:bigint>")
    def keys_of(texts: pa.Array) -> pa.Array:
        parts = []
        for _, part in slices(texts):
            codes, bounds = shingle_sets(part)
            a, b = set_keys(codes, bounds)
            parts.append(pa.StructArray.from_arrays([pa.array(np.diff(bounds)), pa.array(a), pa.array(b)], ["n", "a", "b"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n", pa.int64()), ("a", pa.int64()), ("b", pa.int64())]))

    return keys_of(text)


def packed_sets(text: Column) -> Column:
    """Each text's sorted shingle hashes as 8 bytes each."""

    @F.arrow_udf("binary")
    def sets_of(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in slices(texts):
            codes, bounds = shingle_sets(part)
            out += [codes[s:e].tobytes() for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(out, pa.binary())

    return sets_of(text)


def _packed(rows: list[dict], key: str, columns: tuple[str, ...]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema([(key, pa.int32()), *[(c, pa.binary()) for c in columns]]))


_BY_CODE, _BY_SET = ("codes", "places", "sets"), ("sets", "codes", "often")


def _codes_by_bucket(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Shingles of (owner, n, codes) with the sets that they stand in, packed per bucket of shingles."""
    for batch in batches:
        ends = np.cumsum(batch.column("n").to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], TASK_SHINGLES), side="left"), len(ends))) if len(ends) else []
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            codes = [np.frombuffer(c.as_py(), np.uint64) for c in batch.column("codes")[low:high]]
            size = np.array([len(c) for c in codes])
            codes = np.concatenate(codes)
            names = set_names(batch.column("owner")[low:high].to_numpy(zero_copy_only=False), codes, size)
            place = np.repeat(np.arange(len(size), dtype=np.int32), size)
            bucket = ((codes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            codes, place, at = codes[order], place[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(at)):
                here, places = np.unique(place[at[b] : at[b + 1]], return_inverse=True)
                rows.append({"bucket": int(b), "codes": codes[at[b] : at[b + 1]].tobytes(), "places": places.astype(np.int32).tobytes(), "sets": names[here].tobytes()})
            yield from _packed(rows, "bucket", _BY_CODE).to_batches()


def set_names(owners: np.ndarray, codes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set of each owner."""
    return mix(set_keys(codes, np.append(0, np.cumsum(size)))[0].view(np.uint64) ^ mix(owners.astype(np.int64).view(np.uint64)))


def _often(table: pa.Table, buckets: int) -> pa.Table:
    """How often each shingle of a bucket occurs, for those in several sets, packed by ranges of sets."""
    rows = table.to_pylist()
    code = np.concatenate([np.frombuffer(r["codes"], np.uint64) for r in rows])
    name = np.concatenate([np.frombuffer(r["sets"], np.uint64)[np.frombuffer(r["places"], np.int32)] for r in rows])
    order = np.argsort(code)
    code, name = code[order], name[order]
    starts = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    often = np.diff(np.append(starts, len(code)))
    often = np.repeat(often, often)
    code, name, often = code[often > 1], name[often > 1], often[often > 1]
    order = np.argsort(name)
    code, name, often = code[order], name[order], often[order].astype(np.int32)
    at = np.searchsorted((name >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
    parts = [(int(k), slice(at[k], at[k + 1])) for k in np.flatnonzero(np.diff(at))]
    return _packed([{"part": k, "sets": name[s].tobytes(), "codes": code[s].tobytes(), "often": often[s].tobytes()} for k, s in parts], "part", _BY_SET)


def _rarest(sets: pa.Table, found: pa.Table, percent: int) -> pa.Table:
    """The rarest shingles of each set, one of which any partner shares; those in no other set are counted and left out."""
    name, code, often = (np.concatenate([np.frombuffer(c.as_py(), kind) for c in found[column]] or [np.empty(0, kind)])
                         for column, kind in zip(_BY_SET, (np.uint64, np.uint64, np.int32), strict=True))
    order = np.lexsort((code, often, name))
    name, code = name[order], code[order]
    new = np.append(True, (name[1:] != name[:-1]) | (code[1:] != code[:-1]))[: len(name)]
    name, code = name[new], code[new]
    own, first = np.unique(sets["name"].to_numpy().view(np.uint64), return_index=True)
    n, owner = (sets[c].to_numpy()[first] for c in ("n", "owner"))
    begin, end = np.searchsorted(name, own, side="left"), np.searchsorted(name, own, side="right")
    alone = n - (end - begin)
    taken = np.clip(n - least_overlap(n, percent) + 1 - alone, 0, end - begin)
    return pa.table({"owner": np.repeat(owner, taken), "code": code[ranges(begin, taken)].view(np.int64)}, pa.schema([("owner", pa.int64()), ("code", pa.int64())]))


def rare_postings(sets: DataFrame, percent: int, task_shingles: int) -> DataFrame:
    """(owner, code) of the rarest shingles of each set."""
    buckets = bucket_count(int(sets.agg(F.sum("n")).first()[0] or 0), task_shingles)

    @F.arrow_udf("bigint")
    def name_of(owners: pa.Array, codes: pa.Array) -> pa.Array:
        parts = [np.frombuffer(c.as_py(), np.uint64) for c in codes]
        if not parts:
            return pa.array([], pa.int64())
        return pa.array(set_names(owners.to_numpy(zero_copy_only=False), np.concatenate(parts), np.array([len(p) for p in parts])).view(np.int64))

    packed = sets.select("owner", F.col("n").cast("bigint").alias("n"), "codes").mapInArrow(partial(_codes_by_bucket, buckets=buckets), "bucket int, codes binary, places binary, sets binary")
    often = packed.groupBy("bucket").applyInArrow(lambda t: _often(t, buckets), "part int, sets binary, codes binary, often binary")
    named = sets.select("owner", F.col("n").cast("bigint").alias("n"), name_of("owner", "codes").alias("name"))
    part = F.shiftright(F.shiftrightunsigned("name", 32) * buckets, 32).cast("int")
    named = named.withColumn("part", part)
    rarest = lambda own, found: _rarest(own, found, percent)
    return named.groupBy("part").cogroup(often.groupBy("part")).applyInArrow(rarest, "owner bigint, code bigint")


class PrefixTree:
    """Ordered sets in a compressed prefix tree of flat arrays, breadth first."""

    def __init__(self, sets: list[np.ndarray]):
        flat = np.concatenate(sets)
        _, token, often = np.unique(flat, return_inverse=True, return_counts=True)
        rank = np.empty(len(often), np.int64)
        rank[np.lexsort((np.arange(len(often)), -often))] = np.arange(len(often))
        bounds = np.append(0, np.cumsum([len(s) for s in sets]))
        rows = [np.sort(rank[token[s:e]]).astype(">i4") for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
        self.order = sorted(range(len(rows)), key=lambda k: rows[k].tobytes())
        self.rows = [rows[k].astype(np.int64) for k in self.order]
        self.sizes = np.array([len(r) for r in self.rows])
        self.vocabulary = len(often)
        self.build()

    def build(self) -> None:
        """A node spans sorted sets [low, high) that agree up to ``end``; its own run begins at its parent's end."""
        count = len(self.rows)
        agree = np.zeros(count + 1, np.int64)
        for k in range(1, count):
            a, b = self.rows[k - 1], self.rows[k]
            short = min(len(a), len(b))
            differ = np.flatnonzero(a[:short] != b[:short])
            agree[k] = differ[0] if len(differ) else short
        low, high, start, end, children = [], [], [], [], []
        todo = [(0, count, 0)]
        while todo:
            following = []
            for a, b, begin in todo:
                reach = int(agree[a + 1 : b].min()) if b - a > 1 else len(self.rows[a])
                low.append(a)
                high.append(b)
                start.append(begin)
                end.append(reach)
                inner = a + int((self.sizes[a:b] == reach).sum()) if b - a > 1 else b  # sets that end here sort first
                cuts = [inner, *(inner + 1 + np.flatnonzero(agree[inner + 1 : b] == reach)), b] if inner < b else []
                following += [(int(x), int(y), reach) for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
                children.append(max(0, len(cuts) - 1))
            todo = following
        self.low, self.high, self.start, self.end = map(np.array, (low, high, start, end))
        self.children = np.array(children)
        self.first_child = 1 + np.cumsum(self.children) - self.children
        offset = np.cumsum(self.sizes) - self.sizes
        self.run = offset[self.low] + self.start
        self.tokens = np.concatenate(self.rows)
        self.last = np.where(self.end > 0, self.tokens[np.maximum(offset[self.low] + self.end - 1, 0)], -1)
        self.shortest = np.minimum.reduceat(np.append(self.sizes, 1 << 60), np.column_stack([self.low, self.high]).ravel())[::2]
        self.longest = np.maximum.reduceat(np.append(self.sizes, 0), np.column_stack([self.low, self.high]).ravel())[::2]

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Pairs of sets at least ``percent`` similar that connect the same components as all such pairs."""
        label, out = np.arange(len(self.rows)), []
        member = np.zeros(self.vocabulary, bool)
        for k, row in enumerate(self.rows):
            if (label[k:] == label[k]).all():
                continue
            member[row] = True
            changes = np.append(0, np.cumsum(label[1:] != label[:-1]))
            node, overlap = np.zeros(1, np.int64), np.zeros(1, np.int64)
            while len(node):
                length = self.end[node] - self.start[node]
                inside = np.append(0, np.cumsum(member[self.tokens[ranges(self.run[node], length)]]))
                ends = np.cumsum(length)
                overlap = overlap + inside[ends] - inside[ends - length]
                rest = np.minimum(self.longest[node] - self.end[node], len(row) - np.searchsorted(row, self.last[node], side="right"))
                open_ = (100 + percent) * (overlap + rest) >= percent * (len(row) + self.shortest[node])
                open_ &= self.high[node] > k + 1
                same = (changes[self.high[node] - 1] == changes[self.low[node]]) & (label[self.low[node]] == label[k])
                node, overlap = node[open_ & ~same], overlap[open_ & ~same]
                below = self.children[node]
                complete = np.where(below, self.low[self.first_child[node] % len(self.low)], self.high[node]) - self.low[node]
                other, common = ranges(self.low[node], complete), np.repeat(overlap, complete)
                near = (other > k) & ((100 + percent) * common >= percent * (len(row) + self.sizes[other]))
                for j in other[near]:
                    if label[j] != label[k]:
                        out.append((self.order[k], self.order[j]))
                        label[label == label[j]] = label[k]
                node, overlap = ranges(self.first_child[node], below), np.repeat(overlap, below)
            member[row] = False
        return out


def _link_group(table: pa.Table, percent: int) -> pa.Table:
    owners = table["owner"].to_pylist()
    found = PrefixTree([np.frombuffer(c.as_py(), np.uint64) for c in table["codes"]]).links(percent) if len(owners) > 1 else []
    edges = [(owners[a], owners[b]) for a, b in found]
    return pa.table({"u": [a for a, _ in edges], "v": [b for _, b in edges]}, pa.schema([("u", pa.int64()), ("v", pa.int64())]))


def similar_sets(sets: DataFrame, percent: int = PERCENT, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """(node, root) of the components of similar sets, over ``sets`` of owner (bigint), n and codes (packed shingles).

    A candidate group of more than ``task_shingles`` shingles is cut into
    blocks, and every pair of blocks is a task, so a task stays bounded and no
    pair of sets is missed.
    """
    postings = rare_postings(sets, percent, task_shingles)
    ends = postings.groupBy("code").agg(F.min("owner").alias("least"), F.max("owner").alias("most")).where("least < most")
    ties = postings.join(ends.select("code", "least"), "code").where("owner > least").select(F.col("owner").alias("u"), F.col("least").alias("v"))
    groups = connected_components(ties)
    groups = groups.union(groups.select("root", "root").distinct()).select(F.col("node").alias("owner"), F.col("root").alias("family"))
    member = sets.join(groups, "owner")
    blocks = member.groupBy("family").agg(F.ceil(F.sum("n") / task_shingles).cast("int").alias("blocks"))
    tasks = member.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("owner"), F.col("blocks")).cast("int"))
    tasks = tasks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = tasks.select("family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "owner", "codes")
    links = tasks.groupBy("family", "one", "two").applyInArrow(lambda t: _link_group(t, percent), "u bigint, v bigint")
    return connected_components(links)


def near_duplicates(docs: DataFrame, percent: int = PERCENT, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Shingles are ``SHINGLE_WORDS`` words between white space, A-Z as a-z; two
    documents link when their sets' Jaccard similarity is at least ``percent``.
    The component is the smallest doc_id reachable by links. Texts without
    words link with nothing. Rows that share an id count as one document in
    links; a row without an id takes the component of equal texts, else null.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text")
    sets = write_table(docs.select("doc_id", set_columns(F.col("text")).alias("s")).select("doc_id", "s.n", "s.a", "s.b"), f"{folder}/sets")
    classes = sets.where("n > 0").groupBy("a", "b", "n").agg(F.min("doc_id").alias("owner"))
    total = sets.agg(F.sum("n")).first()[0] or 0
    buckets = bucket_count(int(total) * (100 - percent + 10) // 100, task_shingles)
    packed = docs.mapInArrow(partial(_postings, buckets=buckets, percent=percent), _POSTINGS)
    counted = packed.groupBy("bucket").applyInArrow(lambda t: _count_shared(t, buckets), "part int, owners binary, counts binary")
    counted = counted.groupBy("part").applyInArrow(_add_counts, "a bigint, shared bigint")
    needed = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / 10)
    hopeful = classes.join(counted, "a").where(F.col("shared") >= needed).select(F.col("owner").alias("doc_id")).distinct()
    chosen = docs.join(hopeful, "doc_id", "left_semi").select(F.col("doc_id").alias("owner"), packed_sets(F.col("text")).alias("codes"))
    chosen = write_table(chosen.withColumn("n", F.octet_length("codes") / 8).where("n > 0"), f"{folder}/chosen")
    roots = similar_sets(chosen, percent, task_shingles).select(F.col("node").alias("owner"), "root")
    named = classes.join(roots, "owner", "left").select("a", "b", F.coalesce("root", "owner").alias("component"))
    return sets.join(named, ["a", "b"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each component, the one with the smallest id, with its own columns.

    Repeated rows of a kept id leave one row. Rows without an id stay.
    """
    found = near_duplicates(docs, percent).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(found, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
