"""Removal of lines that were said before, by an exact set-similarity join.

A line is the set of its distinct lower-case words, ordered by rarity in the whole corpus. Two
lines with a Jaccard similarity of at least ``threshold`` share one of their first few words,
and few other lines do. Only these prefixes are shuffled. The shorter line of a pair needs only
about half of its prefix, which leaves out its most frequent words. Candidates must pass bounds
on lengths, on the places of the shared word, and on how much the two sets differ, which a
sketch of each line shows. The few pairs left are compared word for word.

Equal lines count as one. Each line first meets the earliest lines that share a few pairs of
neighbours in its prefix, and is compared with the one most like it. Only lines which that does
not decide meet all others with a common prefix word, so that many variants of one line are not
compared in pairs.

The prefixes of all lines are written once. Their words are then shuffled a slice at a time,
so that the rows on their way take up a fraction of the room.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.id_filter import possible_matches
from wayline.llm.steps import Steps

CELLS = 1 << 17
SLICES = 3
FEW_KEYS = 4
LONG_LINE = 64
WHITE_SPACE = " \t\n\x0b\f\r"


def _words(text: Column) -> Column:
    """Lower-case words of a text, split at white space, with empty ones among them."""
    return F.split(F.lower(text), f"[{WHITE_SPACE}]+")


def line_words(line: Column) -> Column:
    """64-bit hashes of a line's distinct words."""
    return F.array_distinct(F.transform(F.array_remove(_words(line), ""), lambda w: F.xxhash64(w)))


def _has_words(line: Column) -> Column:
    return F.ltrim(line, F.lit(WHITE_SPACE)) != ""


def _lines(documents: DataFrame) -> DataFrame:
    """``id, pos, line`` of each line that is not blank."""
    parts = documents.select("id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return parts.filter(_has_words(F.col("line")))


def word_levels(documents: DataFrame, cells: int = CELLS) -> Column:
    """An array that gives each cell of words a number from 0 to 126, higher for frequent words.

    All words of all documents are counted, by cells of their hashes, so that the counts fit
    into every task. Words that share a cell share its level, which is as good an order.
    """
    every = documents.select(F.explode(_words(F.col("text"))).alias("word"))
    counts = every.groupBy(F.xxhash64("word").bitwiseAND(cells - 1).cast("int").alias("cell")).count()
    levels = [0] * cells
    for row in counts.collect():
        levels[row.cell] = min(126, int(4 * math.log2(row["count"])))
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<long>")


def _prefix(size: Column, share: float) -> Column:
    """How many of a line's rarest words hold one of any ``share`` of its words."""
    return size - F.ceil(size * share - 1e-9).cast("int") + 1


def _distinct_lines(documents: DataFrame, levels: Column, threshold: float) -> DataFrame:
    """The first of equal lines: ``id, pos``, number of words, sketches, rarest words in order.
    None of them is decided yet."""
    # Arrays that can't hold nulls are sorted several times faster.
    level = lambda h: F.coalesce(F.get(levels, h.bitwiseAND(CELLS - 1).cast("int")), F.lit(0).cast("long"))
    rank = lambda h: F.shiftleft(level(h), 56).bitwiseOR(F.shiftrightunsigned(h, 8))
    lines = _lines(documents).select("id", "pos", F.xxhash64("line").alias("same"), F.sort_array(F.transform(line_words(F.col("line")), rank)).alias("words"))
    # Each word flips one bit of the first sketch, and half of the words flip it in the second
    # as well. So lines differ in at least as many words as in bits of either half. The first
    # sketch alone tells short lines apart.
    flip = lambda value: lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", value(w), w.bitwiseAND(63).cast("int")))
    sketch = lambda value: F.aggregate("words", F.lit(0).cast("long"), flip(value))
    one, other = F.lit(1).cast("long"), lambda w: F.shiftrightunsigned(w, 6).bitwiseAND(1)
    size = F.size("words")
    first = F.min(F.struct("id", "pos", size.alias("size"), F.slice("words", F.lit(1), _prefix(size, threshold)).alias("words"))).alias("first")
    sketched = lines.withColumn("sketch", sketch(lambda _: one)).withColumn("sketch2", F.when(size > LONG_LINE, sketch(other)))
    return sketched.groupBy("same", "sketch", "sketch2").agg(first).select("first.*", "sketch", "sketch2", F.lit(False).alias("decided"))


LINE = ("id", "pos", "size", "rank", "sketch", "sketch2")


def _side(lines: DataFrame, side: str, part: int) -> DataFrame:
    """One row per line and prefix word of one slice of words, with the word before it, its
    columns named for a side."""
    rows = lines.select("*", F.posexplode("words").alias("rank", "word")).filter(F.pmod("word", F.lit(SLICES)) == part)
    return rows.select("word", F.get("words", F.col("rank") - 1).alias(f"{side}_before"), *[F.col(c).alias(f"{side}_{c}") for c in (*LINE, "decided")])


def _with_earliest(lines: DataFrame) -> DataFrame:
    """Each line with the earliest ones that share a few of its keys.

    A key is a prefix word with the one before it, since lines that share just one word mostly
    have little else in common. Keys are picked by their hashes, so that alike lines mostly pick
    the same ones.
    """
    key = lambda w, rank: F.struct(F.xxhash64(w, F.get("words", rank - 1)).alias("key"), rank.alias("rank"))
    rows = lines.withColumn("k", F.explode(F.slice(F.sort_array(F.transform("words", key)), 1, FEW_KEYS))).select("*", "k.rank", "k.key")
    earliest = Window.partitionBy("key").orderBy("id", "pos")
    return rows.select(*[F.col(c).alias(f"b_{c}") for c in LINE], *[F.first(c).over(earliest).alias(f"a_{c}") for c in LINE])


def _differing() -> Column:
    """In how many words lines ``a`` and ``b`` differ at least, by their sketches."""
    changed, second = (F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}")) for c in ("sketch", "sketch2"))
    return F.coalesce(F.bit_count(second) + F.bit_count(changed.bitwiseXOR(second)), F.bit_count(changed))


B_IS_LATER = "(b_id > a_id or b_id = a_id and b_pos > a_pos)"


def _may_match(threshold: float) -> Column:
    """Whether lines ``a`` and ``b`` pass the bounds for their first shared word."""
    a, b = F.col("a_size"), F.col("b_size")
    lengths = F.least(a, b) >= F.greatest(a, b) * threshold - 1e-9
    places = F.least(a - F.col("a_rank"), b - F.col("b_rank")) >= (a + b) * (threshold / (1 + threshold)) - 1e-9
    return lengths & places & (_differing() <= (a + b) * ((1 - threshold) / (1 + threshold)) + 1e-9)


def _closest(lines: DataFrame, threshold: float) -> DataFrame:
    """At most one pair for each line ``b``: with the most alike of the earliest lines it meets."""
    most_alike = F.min(F.struct(_differing().alias("differing"), "a_id", "a_pos")).alias("a")
    met = _with_earliest(lines).filter(F.expr(B_IS_LATER) & _may_match(threshold)).groupBy("b_id", "b_pos").agg(most_alike)
    return met.select("a.a_id", "a.a_pos", "b_id", "b_pos")


def _meetings(lines: DataFrame, undecided: DataFrame, part: int, threshold: float) -> DataFrame:
    """Pairs of an earlier line ``a`` and an undecided one ``b`` that share a prefix word of one
    slice.

    Of two undecided lines, the shorter one brings only the words that it needs to meet lines of
    its length or more. Decided lines bring all prefix words, but don't meet each other.

    Alike lines share whole runs of prefix words. They meet at the first word of each run only,
    where the bounds are weakest, so that a pair found at a later word is found there too.
    """
    needed = F.when(F.col("decided"), F.size("words")).otherwise(_prefix(F.col("size"), 2 * threshold / (1 + threshold)))
    shorter = lines.withColumn("words", F.slice("words", F.lit(1), needed))
    once = F.expr(f"case when a_decided or a_size = b_size then {B_IS_LATER} else a_size < b_size end")
    run_starts = F.coalesce(F.col("a_before") != F.col("b_before"), F.lit(True))
    pairs = _side(shorter, "a", part).join(_side(undecided, "b", part), "word").filter(once & _may_match(threshold) & run_starts)
    ends = [F.struct(F.col(f"{side}_id").alias("id"), F.col(f"{side}_pos").alias("pos")) for side in "ab"]
    return pairs.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).select(
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("id", "pos")]
    )


def _similar(pairs: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """The later lines ``id, pos`` of the pairs whose word sets reach the threshold."""
    places = pairs.select(F.col("a_id").alias("id"), F.col("a_pos").alias("pos")).unionAll(pairs.select("b_id", "b_pos"))
    places = places.groupBy("id").agg(F.collect_set("pos").alias("places"))
    texts = possible_matches(documents, places).join(places, "id")
    sets = texts.withColumn("lines", F.split("text", "\n")).select(
        "id", F.explode(F.transform("places", lambda p: F.struct(p.alias("pos"), F.element_at("lines", p + 1).alias("line")))).alias("l")
    ).select("id", "l.pos", line_words(F.col("l.line")).alias("words"))
    early, late = (sets.toDF(f"{side}_id", f"{side}_pos", side) for side in "ab")
    common = F.size(F.array_intersect("a", "b"))
    close = common >= (F.size("a") + F.size("b") - common) * threshold - 1e-9
    found = pairs.join(early, ["a_id", "a_pos"]).join(late, ["b_id", "b_pos"]).filter(close)
    return found.select(F.col("b_id").alias("id"), F.col("b_pos").alias("pos")).distinct()


def new_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Places (``id, pos``) of lines that resemble no earlier line. Blank lines have none."""
    steps = Steps(documents.sparkSession, "new_lines")
    lines = steps.keep(_distinct_lines(documents, word_levels(documents), threshold))
    decided = steps.keep(_similar(steps.keep(_closest(lines, threshold)), documents, threshold))
    marks = decided.withColumn("decided", F.lit(True))
    lines = steps.keep(lines.drop("decided").join(marks, ["id", "pos"], "left").fillna(False, "decided"))
    undecided = lines.filter(~F.col("decided"))
    found = [steps.keep(_meetings(lines, undecided, part, threshold).distinct()) for part in range(SLICES)]
    pairs = reduce(DataFrame.unionAll, found).distinct()
    return steps.keep(undecided.select("id", "pos").join(_similar(pairs, documents, threshold), ["id", "pos"], "left_anti"))


def remove_repeated_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Documents without lines that resemble an earlier one, with all their columns.

    A line goes if an earlier line (smaller ``doc_id``, or before it in the same document)
    has a Jaccard similarity of ``threshold`` or more on distinct words, whether or not that
    line itself stays. Blank lines stay. A document may end up with an empty text but keeps
    its row; ``n_chars``, where there is one, is counted anew. Rows with a null id or text
    are left as they are. Repeated rows with one id are judged as one document.
    """
    docs = documents.select(F.col("doc_id").alias("id"), "text").filter("id is not null and text is not null")
    kept = new_lines(docs, threshold)
    kept = kept.groupBy(F.col("id").alias("_id")).agg(F.collect_list("pos").alias("_kept"))
    stays = lambda line, pos: F.array_contains(F.coalesce("_kept", F.array().cast("array<int>")), pos) | ~_has_words(line)
    text = F.when(F.col("doc_id").isNull(), F.col("text")).otherwise(F.array_join(F.filter(F.split("text", "\n"), stays), "\n"))
    out = documents.join(kept, F.col("doc_id") == F.col("_id"), "left").withColumn("text", text)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(documents.columns)


def document_lines(spark, data_dir: str) -> DataFrame:
    """The texts of ``documents`` without repeated lines, and how many lines went."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    left = remove_repeated_lines(documents)
    return left.select("doc_id", "n_lines", F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n"))).alias("n_left"), "text")
