"""Spelling variants grouped through an index of variable-length grams.

Short grams that many words share say little, so the gram dictionary extends a
gram only while it is frequent. A word is decomposed into the longest
dictionary gram at each of its places. One edit can change only the grams that
reach its place, or would with another character there; the dictionary tells
how many those are at worst. Two words one edit apart therefore share all but
so many of their grams, and at least one of them is among the rarest few of
both words. Only these few are indexed and looked up, by word length and place,
and the words that meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.session import work_dir
from sheaf.sources.sinks import write_table
from sheaf.sources.tables import read_table

#: Letters of words, and the least code points and occurrences of words that are grouped.
LETTERS = "A-Za-z\\u00C0-\\u00FF"
MIN_CHARS, MIN_COUNT = 7, 2
#: A word's form is at least so many times as frequent.
TIMES = 10
#: Code points of grams. Words of SHORTEST + LONGEST code points always keep a gram when edited once.
SHORTEST, LONGEST = 2, 4
#: A gram with more than one in SHARE of all grams is extended, so the dictionary stays small whatever the data.
SHARE = 2000
END = "$"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def long_runs(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Maximal runs of letters with at least ``min_chars`` code points, A-Z in lower case; null gives null."""
    runs = F.regexp_extract_all(text, F.lit(f"([{LETTERS}]{{{min_chars},}}+)"), F.lit(1))
    return F.transform(runs, lambda run: F.translate(run, _UPPER, _LOWER))


def gram_counts(words: DataFrame) -> dict[str, int]:
    """The gram dictionary: frequency of each gram of SHORTEST code points, and of longer ones whose beginning is frequent.

    Every frequent gram has more than one in SHARE of all grams, so at most
    SHARE grams of a length are extended, by one code point each.
    """
    ended = F.concat("word", F.lit(END))
    total = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    counts, frequent = {}, None
    for size in range(SHORTEST, LONGEST + 1):
        places = F.sequence(F.lit(1), F.char_length("word") + (2 - size))
        grams = words.where(F.char_length("word") + 1 >= size).select(F.explode(F.transform(places, lambda at: ended.substr(at, F.lit(size)))).alias("gram"))
        if frequent is not None:
            grams = grams.where(F.substring("gram", 1, size - 1).isin(frequent))
        found = {r["gram"]: r["n"] for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect()}
        counts |= found
        frequent = [gram for gram, n in found.items() if n * SHARE > total and END not in gram]
        if not frequent:
            break
    return counts


class GramIndex:
    """Decomposes words and picks the grams that find every word one edit away."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        self.inner = {gram[:size] for gram in counts for size in range(len(gram))}

    def grams(self, word: str) -> list[str]:
        """The longest dictionary gram at each place; the word ends in END."""
        ended, out = word + END, []
        for at in range(len(ended) - SHORTEST + 1):
            size = SHORTEST
            while size < LONGEST and ended[at : at + size + 1] in self.counts:
                size += 1
            out.append(ended[at : at + size])
        return out

    def affected(self, word: str) -> int:
        """How many grams one edit of the word can change, at worst.

        An edit before or at a place changes the grams that begin there, or
        earlier if the dictionary continues what stands between.
        """
        ended = word + END
        reach = lambda at: sum(ended[begin:at] in self.inner for begin in range(max(0, at - LONGEST + 1), at + 1))
        return max(map(reach, range(len(ended))))

    def rarest(self, word: str) -> list[tuple[str, int]]:
        """Grams with their places, rarest first, one more than an edit can change."""
        placed = sorted((self.counts.get(gram, 0), gram, at) for at, gram in enumerate(self.grams(word)))
        return [(gram, at) for _, gram, at in placed[: self.affected(word) + 1]]


def _indexed(words: DataFrame) -> DataFrame:
    """Add ``grams``, the grams by which each word is found."""
    index = words.sparkSession.sparkContext.broadcast(gram_counts(words))

    @F.arrow_udf("array<struct<gram:string,at:int>>")
    def rarest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grams = GramIndex(index.value)
        for batch in batches:
            rows = [[{"gram": gram, "at": at} for gram, at in grams.rarest(word)] for word in batch.to_pylist()]
            yield pa.array(rows, pa.list_(pa.struct([("gram", pa.string()), ("at", pa.int32())])))

    return words.withColumn("grams", rarest("word"))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of words exactly one inserted, deleted or replaced code point apart, in both directions.

    ``words`` has distinct words of at least SHORTEST + LONGEST code points and
    their counts n. Returns word, n, other and other_n.
    """
    folder = work_dir(words.sparkSession, "spelling")
    grams = write_table(_indexed(words), f"{folder}/grams")
    grams = grams.select("word", "n", F.char_length("word").alias("length"), F.explode("grams").alias("g")).select("word", "n", "length", "g.*")
    # a word one longer has the shared grams at the same places, or one further on behind the edit
    shifts = F.array(*[F.struct(F.lit(more).alias("more"), F.lit(moved).alias("moved")) for more, moved in ((0, 0), (1, 0), (1, 1))])
    probes = grams.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "length", "gram", "at", F.explode(shifts).alias("s"))
    probes = probes.select("other", "other_n", "gram", (F.col("length") + F.col("s.more")).alias("length"), (F.col("at") + F.col("s.moved")).alias("at"))
    met = grams.join(probes, ["gram", "length", "at"])
    one_way = (F.char_length("other") < F.col("length")) | (F.col("other") < F.col("word"))
    pairs = met.where(one_way).where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n").distinct()
    pairs = write_table(pairs, f"{folder}/pairs")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """word and root for every word with a form. Counts grow by TIMES with each step, so few rounds suffice."""
    steps, turn = write_table(forms.select("word", F.col("form").alias("root")), f"{folder}/0"), 0
    while True:
        turn += 1
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        joined = write_table(joined, f"{folder}/{turn}")
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return steps


def group_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """Spelling variants among ``words``, a table of word and n; equal words add up their n.

    Returns each word of at least ``min_chars`` code points and ``min_count``
    occurrences once, with n, n_near (words one edit away), form (the most
    frequent of these, in code-point order on ties, if ``times`` as frequent;
    else null), form_n, and root (the last form in the chain of forms, or the
    word itself). Null words are left out; an empty table gives no rows.
    """
    if min_chars < SHORTEST + LONGEST:
        raise ValueError(f"words need at least {SHORTEST + LONGEST} characters")
    folder = work_dir(words.sparkSession, "variants")
    counted = words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    counted = write_table(counted.where(F.col("n") >= min_count), f"{folder}/words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = counted.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    found = found.withColumn("form_n", F.when(F.col("form_n") >= times * F.col("n"), F.col("form_n")))
    found = found.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
    found = write_table(found, f"{folder}/forms")
    roots = _roots(found.where("form is not null"), f"{folder}/roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_words(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, word and n: how often each text has each of its words of at least ``min_chars`` code points."""
    return docs.select("doc_id", F.explode(long_runs(F.col("text"), min_chars)).alias("word")).groupBy("doc_id", "word").agg(F.count("*").alias("n"))


def document_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(text_words(read_table(spark, data_dir, "documents").select("doc_id", "text")))
