"""Benchmark passages in a corpus, found by suffix arrays.

Documents are cut into shards of about a megabyte. Each shard sorts the
suffixes of its word sequence that can begin a passage, and every suffix of
the benchmark is looked up by binary search. Equal runs of consecutive hits
join into the longest verbatim matches with their positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.words import ALPHANUMERIC, ranges, slices, words
from sheaf.sources.tables import read_table

WINDOW = 10
#: Benchmark text that is held in memory at once, in bytes; more is searched in blocks.
BLOCK_BYTES = 32 << 20

MATCHES = "array<struct<item_id:string,start:int,item_start:int,words:int>>"
_MATCH = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("item_start", pa.int32()), ("words", pa.int32())])


class Passages:
    """Windows of benchmark items, ready to be looked up in suffix arrays."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        found = words(pa.array(texts, pa.string()), ALPHANUMERIC)
        per_item = found.per_doc()
        self.ids = np.array(ids, dtype=object)
        self.vocabulary, code = np.unique(found.code, return_inverse=True)
        span = np.minimum(per_item, window)
        count = np.where(per_item, per_item - span + 1, 0)
        first = np.cumsum(per_item) - per_item
        at = ranges(first, count)
        self.item = np.repeat(np.arange(len(ids)), count)
        self.item_start = at - first[self.item]
        self.span = span[self.item]
        self.shortest = int(self.span.min()) if len(at) else 0
        column = np.arange(window)
        padded = np.append(code + 1, np.zeros(window, np.int64))
        self.words = np.where(column < self.span[:, None], padded[at[:, None] + column], 0)

    def find(self, texts: pa.Array) -> list[dict]:
        """For each text its word count, the words inside any window, and its longest matches."""
        found = words(texts, ALPHANUMERIC)
        n_words = found.per_doc()
        hit, matches = np.zeros(len(texts), np.int64), [[] for _ in range(len(texts))]
        if self.shortest and len(found.code):
            word, window = self.occurrences(found.code, found.doc)
            if len(word):
                self.collect(word, window, found.doc, n_words, hit, matches)
        return [{"n_words": int(n), "n_hit": int(h), "matches": m} for n, h, m in zip(n_words, hit, matches, strict=True)]

    def occurrences(self, code: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word position, window) of every window that occurs in the shard."""
        place = np.minimum(np.searchsorted(self.vocabulary, code), len(self.vocabulary) - 1)
        rank = np.where(self.vocabulary[place] == code, place + 1, 0)
        stop = np.append((rank == 0) | np.append(doc[1:] != doc[:-1], True), True)
        stops = np.flatnonzero(stop)
        at = np.arange(len(rank))
        end = stops[np.searchsorted(stops, at)]
        end += rank[np.minimum(end, len(rank) - 1)] > 0  # a text's last word still belongs to its run
        starts = np.flatnonzero((rank > 0) & (end - at >= self.shortest))
        none = np.empty(0, np.int64)
        if not len(starts):
            return none, none
        width = self.words.shape[1]
        padded = np.append(rank, np.zeros(width, np.int64))

        def suffix_words(rows: np.ndarray) -> np.ndarray:
            column = rows[:, None] + np.arange(width)
            return np.where(column < end[rows][:, None], padded[column], 0)

        order = self.sorted_suffixes(starts, rank, end, width)
        low = self.search(order, suffix_words, upper=False)
        high = self.search(order, suffix_words, upper=True)
        window = np.repeat(np.arange(len(low)), high - low)
        return order[ranges(low, high - low)], window

    @staticmethod
    def sorted_suffixes(starts: np.ndarray, rank: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
        """Suffix array of the kept starts, ordered by ``width`` words at least, by prefix doubling."""
        key, step = rank.copy(), 1
        keep = np.flatnonzero(np.bincount(ranges(starts, np.minimum(end[starts] - starts, width)), minlength=len(rank)))
        while step < width:
            after = keep + step
            inside = after < end[keep]
            second = np.where(inside, key[np.minimum(after, len(key) - 1)], 0)
            key[keep] = np.unique(key[keep] * (int(key.max()) + 1) + second, return_inverse=True)[1] + 1
            step *= 2
        return starts[np.argsort(key[starts], kind="stable")]

    def search(self, order: np.ndarray, suffix_words, upper: bool) -> np.ndarray:
        """First place in the suffix array not before (or, for ``upper``, after) each window."""
        low, high = np.zeros(len(self.item), np.int64), np.full(len(self.item), len(order))
        column, rows = np.arange(self.words.shape[1]), np.arange(len(self.item))
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, len(order) - 1)
            theirs = suffix_words(order[middle])
            differs = (theirs != self.words) & (column < self.span[:, None])
            first = differs.argmax(axis=1)
            less = theirs[rows, first] < self.words[rows, first]
            if upper:
                less |= ~differs.any(axis=1)
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        return low

    def collect(self, word, window, doc, n_words, hit, matches) -> None:
        """Fill in the words hit per text and join consecutive windows of an item into matches."""
        span = self.span[window]
        change = np.bincount(word, minlength=len(doc) + 1) - np.bincount(word + span, minlength=len(doc) + 1)
        hit += np.bincount(doc[np.cumsum(change)[: len(doc)] > 0], minlength=len(hit))
        item, start = self.item[window], self.item_start[window]
        order = np.lexsort((word, word - start, item))
        item, start, word, span = item[order], start[order], word[order], span[order]
        goes_on = (item[1:] == item[:-1]) & (word[1:] == word[:-1] + 1) & (start[1:] == start[:-1] + 1) & (doc[word[1:]] == doc[word[:-1]])
        first = np.flatnonzero(np.append(True, ~goes_on))
        last = np.append(first[1:], len(word)) - 1
        base = np.cumsum(n_words) - n_words
        for f, e in zip(first, last, strict=True):
            d = doc[word[f]]
            matches[d].append({"item_id": self.ids[item[f]], "start": int(word[f] - base[d]), "item_start": int(start[f]), "words": int(word[e] - word[f] + span[e])})


def find_passages(text: Column, passages: Passages, spark: SparkSession) -> Column:
    """Struct of n_words, n_hit and matches for a text column; null texts have no words."""
    shared = spark.sparkContext.broadcast(passages)

    @F.arrow_udf(f"struct<n_words:bigint,n_hit:bigint,matches:{MATCHES}>")
    def passages_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(_MATCH))])
        for batch in batches:
            yield pa.array([row for _, part in slices(batch) for row in shared.value.find(part)], kind)

    return passages_of(text)


def benchmark_blocks(items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> Iterator[Passages]:
    """The benchmark (item_id, text) in parts of about ``block_bytes``, read one at a time."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = part.select(F.col("item_id").cast("string"), "text").toArrow()
        yield Passages(rows["item_id"].to_pylist(), rows["text"].to_pylist(), window)


def mark_contamination(docs: DataFrame, items: DataFrame, out: str = "contamination", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add a struct ``out`` with n_words, n_hit and matches of benchmark ``items`` in each document.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one; ``n_hit`` counts the document's words inside any of them.
    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z. A
    match without an item id still counts. A benchmark searched in several
    blocks adds up ``n_hit`` from the union of the matches.
    """
    spark = docs.sparkSession
    parts = [find_passages(F.col("text"), p, spark) for p in benchmark_blocks(items, window, block_bytes)]
    if len(parts) == 1:
        return docs.withColumn(out, parts[0])
    names = [f"__part{i}" for i in range(len(parts))]
    docs = docs.withColumns(dict(zip(names, parts, strict=True)))
    matches = F.flatten(F.array(*[F.col(n)["matches"] for n in names]))
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["words"]).alias("end"))))
    covered = F.aggregate(
        ordered,
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("to")),
        lambda a, m: F.struct(
            (a["n"] + F.greatest(m["end"] - F.greatest(m["start"], a["to"]), F.lit(0))).cast("bigint").alias("n"),
            F.greatest(m["end"], a["to"]).alias("to"),
        ),
    )["n"]
    result = F.struct(F.col(names[0])["n_words"].alias("n_words"), covered.alias("n_hit"), matches.alias("matches"))
    return docs.withColumn(out, result).drop(*names)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents that share no window with the benchmark, with their own columns."""
    marked = mark_contamination(docs, items, "__contamination", window)
    return marked.where(F.col("__contamination.n_hit") == 0).drop("__contamination")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit and the items they come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, data_dir, "benchmark")).drop("text")
    ids = F.array_sort(F.array_distinct(F.filter(F.col("contamination.matches.item_id"), lambda i: i.isNotNull())))
    return marked.select("doc_id", "contamination.n_words", "contamination.n_hit", ids.alias("ids")).select(
        "doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
