"""Near-duplicate lines removed across a corpus, in Spark expressions only.

If two lines are within ``threshold`` edits, one of the threshold + 1 segments
of the shorter one stands unchanged in the other, close to its old place. So
each distinct line indexes its segments by line length and segment number, and
looks up its own substrings there. Lines that meet are compared by a banded
bit-parallel edit distance.

Where many lines share a segment, as the copies of a form do, they are split
again into more parts. Then all but ``threshold`` of the parts must stand
unchanged, so only lines that differ in the same few places still meet.

Lines of ``WORDS_PER_EDIT`` words or more are compared word by word, and may
differ in one word for each ``WORDS_PER_EDIT``. Their threshold + 1 segments
are ``SEGMENT`` words each, half of them counted from the start of the line and
half from its end. Of two near lines, one half holds fewer edits than segments.
Going inwards from that end, some segment n stands unchanged behind at most n
edits, so a line looks for it within n words of its own place only.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.session import work_dir
from sheaf.sources.sinks import write_table
from sheaf.sources.tables import read_table

#: Characters that may differ in lines of fewer than WORDS_PER_EDIT words.
THRESHOLD = 1
MIN_CHARS = 20
#: Longer lines may differ in one word for each WORDS_PER_EDIT, and in MOST_EDITS at most: their band of the edit table fits 64 bits.
WORDS_PER_EDIT = 20
MOST_EDITS = 30
#: Words of a segment of these lines: half of WORDS_PER_EDIT, so that threshold + 1 segments fit any of them.
SEGMENT = WORDS_PER_EDIT // 2
#: Lines whose hashes may be broadcast: 16 bytes each.
BROADCAST_LINES = 1_000_000
#: Lines that may share a segment before they are split into more parts.
CROWD = 64
#: Pairs of longer lines that one task compares.
TASK_PAIRS = 1000
_NO_ID = -(1 << 63)


def _start(length: Column, number: Column | int, parts: int) -> Column:
    """0-based start of a part; the last ones are a character longer where the length does not divide."""
    longer = length % parts
    return ((length - longer) / parts * number + F.greatest(longer + number - parts, F.lit(0))).cast("int")


def _kept(line: Column, parts: int, steps: tuple[int, ...], shorter: int = 0) -> Column:
    """Hashes of what is left of a line without each choice of ``len(steps)`` of its parts.

    The parts are those of a line ``shorter`` characters shorter, and what
    follows the nth part left out stands ``steps[n]`` characters further on.
    """
    length = F.char_length(line) - shorter
    choices = list(combinations(range(parts), len(steps)))

    def rest(out: Column | list[Column]) -> Column:
        pieces, begin, moved = [], F.lit(0), 0
        for n, step in enumerate(steps):
            pieces.append(line.substr(begin + (moved + 1), _start(length, out[n], parts) - begin))
            begin, moved = _start(length, out[n] + 1, parts), moved + step
        return F.xxhash64(length, *[out[n] for n in range(len(steps))], *pieces, line.substr(begin + (moved + 1), length - begin))

    if parts == len(steps) + 1:  # every line of the corpus passes here, so each hash is compiled
        return F.array(*[rest([F.lit(n) for n in out]) for out in choices])
    literal = ", ".join(f"array({', '.join(map(str, out))})" for out in choices)
    return F.transform(F.expr(f"array({literal})"), rest)


def _looked_up(line: Column, parts: int, threshold: int) -> Column:
    """Hashes that the line shares with one at most ``threshold`` edits away and no longer."""
    steps = [s for s in product(range(-threshold, threshold + 1), repeat=threshold) if sum(map(abs, s)) <= threshold and sum(s) >= 0]
    return F.array_distinct(F.concat(*[_kept(line, parts, s, sum(s)) for s in steps]))


def within_edits(a: Column, b: Column, threshold: Column | int) -> Column:
    """Whether two arrays, each longer than ``threshold`` (1 to ``MOST_EDITS``), are at most that many edits apart.

    A column of the edit table is the differences between its neighbouring
    cells, one bit per cell of a band of 2 * threshold + 1 around the diagonal.
    """
    limit = F.lit(threshold) if isinstance(threshold, int) else threshold
    items = F.array(F.struct(a.alias("a"), b.alias("b"), limit.cast("int").alias("t")))
    # a lambda over one element holds the arrays as values, so they are not computed again for every item
    return F.transform(items, lambda pair: _within_edits(pair["a"], pair["b"], threshold if isinstance(threshold, int) else pair["t"]))[0]


def _within_edits(a: Column, b: Column, threshold: Column | int) -> Column:
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    bit = lambda place: F.call_function("shiftleft", one, F.lit(place) if isinstance(place, int) else place)
    corner = bit(threshold * 2)
    band = corner - one + corner

    def equal(at: Column) -> Column:
        letter = F.get(b, at)
        here = lambda k: F.when(F.get(a, at + (k - threshold)) == letter, bit(k)).otherwise(none)
        if isinstance(threshold, int):
            return reduce(Column.bitwiseOR, [here(k) for k in range(2 * threshold + 1)])
        return F.aggregate(F.sequence(F.lit(0), threshold * 2), none, lambda bits, k: bits.bitwiseOR(here(k)))

    def column(state: Column, same: Column, at: Column) -> Column:
        up, down = state["up"], state["down"]
        return F.struct(up.alias("up"), down.alias("down"), state["edge"].alias("edge"), state["edits"].alias("edits"), at.alias("at"),
                        (same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down).bitwiseAND(band).alias("diagonal"))

    def advance(s: Column) -> Column:
        diagonal, up, down = s["diagonal"], s["up"], s["down"]
        right_up = down.bitwiseOR(F.bitwise_not(diagonal.bitwiseOR(up)).bitwiseAND(band))
        right_down = diagonal.bitwiseAND(up)
        moved = F.shiftright(diagonal, 1)
        on_band = s["at"] < F.size(a) - threshold
        sign = lambda bits: (bits.bitwiseAND(s["edge"]) != 0).cast("int")
        edits = F.when(on_band, (diagonal.bitwiseAND(corner) == 0).cast("int")).otherwise(sign(right_up) - sign(right_down))
        return F.struct(
            right_down.bitwiseOR(F.bitwise_not(moved.bitwiseOR(right_up)).bitwiseAND(band)).alias("up"),
            moved.bitwiseAND(right_up).alias("down"),
            F.when(on_band, s["edge"]).otherwise(F.shiftright(s["edge"], 1)).alias("edge"),
            (s["edits"] + edits).alias("edits"),
        )

    limit = F.lit(threshold) if isinstance(threshold, int) else threshold
    start = F.struct((band - bit(threshold) + one).alias("up"), none.alias("down"), bit(threshold * 2 - 1).alias("edge"), limit.alias("edits"))
    # the inner folds over one element compute the column's equal cells and diagonal bits once for all that use them
    step = lambda s, at: F.aggregate(F.transform(F.array(equal(at)), lambda same: column(s, same, at)), s, lambda _, c: advance(c))
    final = F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start, step)
    return (F.abs(F.size(a) - F.size(b)) <= threshold) & (final["edits"] <= threshold)


def could_be_near(a: Column, b: Column, threshold: int) -> Column:
    """Whether all but ``threshold`` of ``a``'s eighths stand in ``b`` within that many places of their old one.

    Each edit touches one eighth at most, so texts within the threshold always pass.
    """
    parts = 8 + threshold
    kept = F.lit(0)
    for number in range(parts):
        start = _start(F.char_length(a), number, parts)
        size = _start(F.char_length(a), number + 1, parts) - start
        own = a.substr(start + 1, size)
        around = b.substr(F.greatest(start + 1 - threshold, F.lit(1)), size + 2 * threshold)
        kept = kept + F.contains(around, own).cast("int")
    return kept >= parts - threshold


def _n_words(line: Column) -> Column:
    return F.char_length(line) - F.char_length(F.replace(line, F.lit(" "))) + 1


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that takes part: where it stands and two hashes of it."""
    exploded = docs.select("doc", "body", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return exploded.where(F.char_length("line") >= min_chars).withColumns(
        {"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")}
    )


def _with_texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines whose hashes are ``wanted``, a written table: broadcast up to ``BROADCAST_LINES``, else by a shuffled join."""
    return lines.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_LINES else wanted, wanted.columns, "left_semi")


def meeting_lines(lines: DataFrame, threshold: int, folder: str, crowd: int = CROWD) -> DataFrame:
    """Pairs (h1, h2, g1, g2) of distinct lines that could be within ``threshold`` edits, each pair once.

    Only hashes are shuffled. Lines that share a hash with more than ``crowd``
    others are split into four times as many parts, until the parts are single
    characters; such lines then differ in nothing but ``threshold`` characters.
    """
    parts, levels = threshold + 1, []
    while True:
        level = f"{folder}/{parts}"
        own, probe = _kept(F.col("line"), parts, (0,) * threshold), _looked_up(F.col("line"), parts, threshold)
        keys = lines.select("h1", "h2", F.struct(F.char_length("line").alias("length"), own.alias("own"), probe.alias("probe")).alias("keys"))
        keys = write_table(keys.groupBy("h1", "h2").agg(F.first("keys").alias("keys")), f"{level}/keys")
        index = keys.select("h1", "h2", "keys.length", F.explode("keys.own").alias("part"))
        probe = keys.select(F.col("h1").alias("g1"), F.col("h2").alias("g2"), F.explode("keys.probe").alias("part"))
        sizes = index.where(F.col("length") > parts).groupBy("part").agg(F.count("*").alias("n"))
        crowded = write_table(sizes.where(F.col("n") > crowd).select("part"), f"{level}/crowded")
        met = index.join(crowded, "part", "left_anti").join(probe, "part")
        one, other = F.struct("h1", "h2"), F.struct(F.col("g1").alias("h1"), F.col("g2").alias("h2"))
        pair = met.where(one != other).select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
        pair = pair.select("a.h1", "a.h2", F.col("b.h1").alias("g1"), F.col("b.h2").alias("g2"))
        levels.append(write_table(pair.distinct(), f"{level}/pairs"))
        if crowded.isEmpty():
            return reduce(DataFrame.union, levels).distinct() if len(levels) > 1 else levels[0]
        again = probe.join(crowded, "part", "left_semi").select(F.col("g1").alias("h1"), F.col("g2").alias("h2")).distinct()
        lines, parts = _with_texts(lines, write_table(again, f"{level}/again")), 4 * parts


def near_lines(lines: DataFrame, threshold: int, crowd: int = CROWD) -> DataFrame:
    """(h1, h2) of the distinct lines that have an earlier one within ``threshold`` edits; one of the two has under ``WORDS_PER_EDIT`` words."""
    folder = work_dir(lines.sparkSession, "lines")
    pairs = meeting_lines(lines, threshold, folder, crowd)
    wanted = write_table(pairs.select("h1", "h2").union(pairs.select("g1", "g2")).distinct(), f"{folder}/wanted")
    texts = _with_texts(lines, wanted).groupBy("h1", "h2").agg(F.min(F.struct("doc", "body", "pos", "line")).alias("one"))
    texts = write_table(texts, f"{folder}/texts")
    other = texts.select(F.col("h1").alias("g1"), F.col("h2").alias("g2"), F.col("one").alias("other"))
    both = pairs.join(texts, ["h1", "h2"]).join(other, ["g1", "g2"])
    one, other = F.col("one.line"), F.col("other.line")
    near = both.where(F.least(_n_words(one), _n_words(other)) < WORDS_PER_EDIT).where(could_be_near(one, other, threshold))
    near = near.where(within_edits(F.split(one, ""), F.split(other, ""), threshold))
    mine, theirs = (F.struct(*[F.col(f"{side}.{c}") for c in ("doc", "body", "pos")]) for side in ("one", "other"))
    later = F.when(mine > theirs, F.struct("h1", "h2")).otherwise(F.struct(F.col("g1").alias("h1"), F.col("g2").alias("h2")))
    return near.select(later.alias("later")).select("later.h1", "later.h2").distinct()


def _word_edits(words: Column) -> Column:
    """Edits allowed in a line of so many words."""
    return F.least(F.floor(words / WORDS_PER_EDIT), F.lit(MOST_EDITS)).cast("int")


def _hashed_words(line: Column) -> Column:
    return F.transform(F.split(line, " "), lambda word: F.xxhash64(word))


def _segments(words: Column) -> Column:
    """What a line looks up: hashes of SEGMENT words and the end that they are counted from. The last bit is set for the line's own segments."""
    edits = _word_edits(F.size(words))

    def from_end(end: int, last: Column) -> Column:
        places = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), last), lambda n: F.sequence(n * (SEGMENT - 1), n * (SEGMENT + 1)))))
        start = (lambda place: F.size(words) - SEGMENT - place + 1) if end else (lambda place: place + 1)
        hashed = lambda place: F.xxhash64(F.lit(end), F.slice(words, start(place), SEGMENT)).bitwiseAND(F.lit(-2))
        return F.transform(places, lambda place: hashed(place) + (place % SEGMENT == 0).cast("int"))

    return F.array_distinct(F.concat(from_end(0, F.floor((edits - 1) / 2).cast("int")), from_end(1, F.floor(edits / 2).cast("int"))))


def _parities(words: Column) -> list[Column]:
    """Whether each of 256 groups of words occurs an odd number of times, as bits of four columns. One edit changes two bits at most."""
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int"))
    part = lambda word: F.shiftright(word, 6).bitwiseAND(F.lit(3))
    odd = lambda n: F.aggregate(F.filter(words, lambda word: part(word) == n), F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(bit(word)))
    return [odd(n).alias(f"odd{n}") for n in range(4)]


def _could_be_near(a: str, b: str) -> Column:
    """Whether two different lines are about as long and have about the same words. Near lines always pass."""
    mine, theirs = F.col(f"{a}.words"), F.col(f"{b}.words")
    edits = _word_edits(F.least(mine, theirs))
    changed = sum(F.bit_count(F.col(f"{a}.odd{n}").bitwiseXOR(F.col(f"{b}.odd{n}"))) for n in range(4))
    return (F.col(f"{a}.h1") != F.col(f"{b}.h1")) & (F.abs(mine - theirs) <= edits) & (changed <= edits * 2)


def _later_lines(texts: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """(h1, h2) of the later line of each of the ``pairs`` (h1, g1) that is near."""
    pairs = write_table(pairs.select(F.least("h1", "g1").alias("h1"), F.greatest("h1", "g1").alias("g1")).distinct(), f"{folder}/pairs")
    both = pairs.join(texts.select("h1", F.col("line").alias("one")), "h1").join(texts.select(F.col("h1").alias("g1"), F.col("line").alias("other")), "g1")
    one, other = F.col("one.words"), F.col("other.words")
    edits = _word_edits(F.least(F.size(one), F.size(other)))
    alike = (F.size(F.array_except(one, other)) <= edits) & (F.size(F.array_except(other, one)) <= edits)
    # comparing takes long for few bytes, so partitions follow the number of pairs
    near = both.where(alike).repartition(pairs.count() // TASK_PAIRS + 1).where(within_edits(one, other, edits))
    return write_table(near.select(F.greatest("one", "other").alias("later")).select("later.h1", "later.h2").distinct(), f"{folder}/later")


def near_long_lines(lines: DataFrame) -> DataFrame:
    """(h1, h2) of the distinct lines that have an earlier one within one word edit for each ``WORDS_PER_EDIT`` words.

    All lines with a segment are first held against the earliest of them,
    which settles most copies of a form; only the others are held against all.
    """
    folder = work_dir(lines.sparkSession, "long-lines")
    # a lambda over one element holds the words as a value, so they are not computed again for every segment
    segments = F.transform(F.array(_hashed_words(F.col("line"))), _segments)[0]
    index = write_table(lines.select("h1", segments.alias("segments")).groupBy("h1").agg(F.first("segments").alias("segments")), f"{folder}/index")
    rows = index.select("h1", F.explode("segments").alias("found"))
    rows = rows.select("h1", F.col("found").bitwiseAND(F.lit(-2)).alias("segment"), (F.col("found") % 2 != 0).alias("own"))
    shared = rows.groupBy("segment").agg(F.count("*").alias("n"), F.max("own").alias("own")).where("n > 1 and own").select("segment")
    met = write_table(_with_texts(rows, write_table(shared, f"{folder}/shared")), f"{folder}/met")

    texts = _with_texts(lines, write_table(met.select("h1").distinct(), f"{folder}/wanted"))
    texts = texts.groupBy("h1").agg(F.min(F.struct("doc", "body", "pos", "h1", "h2", _hashed_words(F.col("line")).alias("words"))).alias("line"))
    texts = write_table(texts, f"{folder}/texts")
    marks = write_table(texts.select("h1", F.struct("line.doc", "h1", F.size("line.words").alias("words"), *_parities(F.col("line.words"))).alias("one")), f"{folder}/marks")
    met = write_table(met.join(marks, "h1").select("segment", "own", "one"), f"{folder}/marked")

    first = met.groupBy("segment").agg(F.min("one").alias("first"))
    pairs = met.join(first, "segment").where(_could_be_near("one", "first")).select("one.h1", F.col("first.h1").alias("g1"))
    settled = _later_lines(texts, pairs, f"{folder}/first")
    left = met.withColumn("h1", F.col("one.h1")).join(settled, "h1", "left_anti").select("segment", "own", "one")
    earlier = met.select("segment", F.col("one").alias("other"), F.col("own").alias("other_own"))
    pairs = left.join(earlier, "segment").where((F.col("own") | F.col("other_own")) & (F.col("other.doc") <= F.col("one.doc")) & _could_be_near("one", "other"))
    return settled.union(_later_lines(texts, pairs.select("one.h1", F.col("other.h1").alias("g1")), f"{folder}/all"))


def repeated_lines(docs: DataFrame, threshold: int = THRESHOLD, min_chars: int = MIN_CHARS, crowd: int = CROWD) -> DataFrame:
    """Positions of removable lines per text: doc, body and ``repeats`` (array of 0-based line numbers).

    ``docs`` has doc (id, never null), body (hash of the text) and text.
    """
    lines = _lines(docs, min_chars)
    words = _n_words(F.col("line"))
    near = near_lines(lines.where(words < WORDS_PER_EDIT + threshold), threshold, crowd).union(near_long_lines(lines.where(words >= WORDS_PER_EDIT)))
    near = near.distinct().withColumn("near", F.lit(True))
    places = lines.select("h1", "h2", "doc", "body", "pos")
    kept = places.groupBy("h1", "h2").agg(F.min(F.struct("doc", "body", "pos")).alias("first"))
    marked = places.join(kept.join(near, ["h1", "h2"], "left"), ["h1", "h2"])
    again = F.struct("doc", "body", "pos") != F.col("first")
    return marked.where(again | F.col("near")).groupBy("doc", "body").agg(F.collect_set("pos").alias("repeats"))


def drop_repeated_lines(docs: DataFrame, threshold: int = THRESHOLD, min_chars: int = MIN_CHARS, crowd: int = CROWD) -> DataFrame:
    """Documents without the lines that an earlier line of the corpus nearly has.

    Nearly means within one inserted, deleted or replaced word for each
    ``WORDS_PER_EDIT`` words of the shorter line, ``MOST_EDITS`` at most. If that line
    has fewer words, it means within ``threshold`` characters (1 at least).
    Earlier means a smaller doc_id, then a higher place in the text. Lines
    under ``min_chars`` characters stay, as do all documents, null texts and
    other columns; a text whose every line is a repeat becomes empty. Rows that
    repeat an id and a text get the same result.
    """
    doc, body = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), F.xxhash64("text")
    repeats = repeated_lines(docs.select(doc.alias("doc"), body.alias("body"), "text"), threshold, min_chars, crowd)
    repeats = repeats.select(F.col("doc").alias("__doc"), F.col("body").alias("__body"), F.col("repeats").alias("__repeats"))
    joined = docs.withColumns({"__doc": doc, "__body": body}).join(repeats, ["__doc", "__body"], "left")
    # exploding one element keeps the split lines as a column, so they are not split again for every line
    lined = joined.withColumn("__lines", F.explode_outer(F.array(F.when(F.col("__repeats").isNotNull(), F.split("text", "\n")))))
    left = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__repeats"))
    text = F.when(F.col("__repeats").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda p: F.get("__lines", p)), "\n"))
    return lined.withColumn("text", text).select(*docs.columns)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated lines."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
