"""Benchmark questions inside documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders. Runs of
``window`` template tokens are hash-joined between documents and benchmark items. Within
one alignment, a name or unit of the item either stays or becomes the value that most often
stands in its place; windows with another value do not count. Equal numbers may be separate
parameters of a question, so each may change on its own.

A capitalised word that opens a sentence may be a name or not. Windows with such words are
compared in both readings.

Windows with too few plain words for a template are compared word for word, and so are
items that are too short for a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.text_arrays import Words, mix, windows, words

# Words that count as units after a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms "
    "ton tons lb pound pounds oz ml l litre litres liter liters gallon gallons s sec second seconds min "
    "minute minutes h hour hours day days week weeks month months year years dollar dollars cent cents "
    "euro euros percent degree degrees watt watts volt volts mph kmh"
).split()

FILTER_BITS = 1 << 22
_SCHEMA = "id long, window long, at long, slots array<long>, dense boolean, literal boolean, short int"
_LITERAL, _NUMBER, _NAME, _UNIT = range(4)
_PLACEHOLDERS = mix(np.arange(4, dtype=np.uint64))
_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in ".!?\n\r:;\"|"]] = True
_SPACE = np.zeros(256, bool)
_SPACE[[ord(c) for c in " \t\n\r"]] = True


def _unit_hashes() -> np.ndarray:
    return next(words(pa.array(UNITS))).hash


def template(w, units: np.ndarray, full_names: bool = False) -> tuple[np.ndarray, ...]:
    """First word, kind, word hash and opener flag of each template token.

    Names are capitalised words inside a sentence; a run of them is one name. Digits
    joined by one sign, such as 12.5 or 3:40, are one number. Openers are capitalised
    words that start a sentence; they are plain words, but with ``full_names`` one that
    stands before a name is a part of it.
    """
    if not len(w.hash):
        return w.row, w.row, w.hash, w.row.astype(bool)
    data, start = w.data, w.start
    first = data[start]
    second = data[np.minimum(start + 1, len(data) - 1)]
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    breaks = np.r_[0, np.cumsum(_BREAK[data])]
    before = np.r_[0, w.end[:-1]]
    follows = np.r_[False, w.row[1:] == w.row[:-1]]
    inside = follows & (breaks[start] == breaks[before])
    opener = capital & ~inside
    kind = np.where((first >= 48) & (first <= 57), _NUMBER, np.where(capital & inside, _NAME, _LITERAL))
    after_number = np.r_[False, kind[:-1] == _NUMBER] & follows
    kind[(kind == _LITERAL) & after_number & np.isin(w.hash, units)] = _UNIT
    spaced = _SPACE[data[np.maximum(start - 1, 0)]]
    near = (start - before == 1) & inside
    if full_names:
        kind[opener & np.r_[(near & spaced & (kind == _NAME))[1:], False]] = _NAME
    joined = (start - before == 1) & follows & ~opener & np.r_[False, kind[1:] == kind[:-1]]
    joined &= ((kind == _NUMBER) & ~spaced) | ((kind == _NAME) & spaced)
    heads = np.flatnonzero(~joined)
    kind = kind[heads]
    return heads, kind, np.add.reduceat(w.hash, heads), opener[heads]


def _readings(token, opener, plain, at, weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, hash and openers taken as names (one bit each) of each reading of the
    windows ``at`` that leaves at least half plain words."""
    size = len(weights)
    total = sum(token[at + k] * weights[k] for k in range(size))
    named = np.zeros(len(at), np.int64)
    for k in range(size):
        more = np.flatnonzero(opener[at + k] & (2 * (plain - 1) >= size))
        other = total[more] + (_PLACEHOLDERS[_NAME] - token[at[more] + k]) * weights[k]
        total, named = np.r_[total, other], np.r_[named, named[more] | (1 << k)]
        at, plain = np.r_[at, at[more]], np.r_[plain, plain[more] - 1]
    return at, mix(total), named


def _held_by(wanted: np.ndarray | None, h: np.ndarray) -> np.ndarray:
    if wanted is None:
        return np.ones(len(h), bool)
    return (wanted[(h >> np.uint64(6)) % np.uint64(len(wanted))] >> (h & np.uint64(63))) & np.uint64(1) == 1


def _short_texts(w: Words, tokens: np.ndarray, size: int, lengths: list[int] | None) -> Iterator[tuple]:
    """Row, hash and length of runs of ``lengths`` words; without ``lengths``, of the whole
    texts that have fewer than ``size`` template tokens."""
    counts = np.bincount(w.row, minlength=w.rows)
    short = (counts > 0) & (np.bincount(w.row[tokens], minlength=w.rows) < size)
    for n in np.unique(counts[short]).tolist() if lengths is None else lengths:
        at, h = windows(w.row, w.hash, n)
        keep = (short & (counts == n))[w.row[at]] if lengths is None else np.ones(len(at), bool)
        yield w.row[at[keep]], h[keep], n


def _template_windows(
    batches: Iterator[pa.RecordBatch], size: int, wanted: np.ndarray | None, units: np.ndarray, lengths: list[int] | None = None
) -> Iterator[pa.RecordBatch]:
    """Windows of templates, ``literal`` ones and ``short`` texts; only those that ``wanted``
    may hold.

    ``dense`` windows have less than half plain words if all their openers are names. They
    are also given word for word, without slots.
    """

    def rows(ids, row, h, at, slots, dense, literal, short=0):
        offsets = pa.array(np.arange(len(h) + 1, dtype=np.int32) * size)
        return pa.RecordBatch.from_arrays(
            [
                ids.take(pa.array(row)),
                pa.array(h.view(np.int64)),
                pa.array(at),
                pa.ListArray.from_arrays(offsets, pa.array(slots.reshape(-1).view(np.int64))),
                pa.array(dense),
                pa.array(np.full(len(h), literal)),
                pa.array(np.full(len(h), short, np.int32)),
            ],
            ["id", "window", "at", "slots", "dense", "literal", "short"],
        )

    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    span = np.arange(size)
    for batch in batches:
        for w in words(batch.column(1)):
            places = template(w, units)[0]
            for row, h, n in _short_texts(w, places, size, lengths):
                keep = _held_by(wanted, h)
                row, h = row[keep], h[keep]
                none = np.zeros((len(h), size), np.uint64)
                yield rows(batch.column(0), row + w.first_row, h, np.zeros(len(h), np.int64), none, np.zeros(len(h), bool), True, n)
            for full_names in (False, True):
                heads, kind, value, opener = template(w, units, full_names)
                row = w.row[heads]
                at = np.flatnonzero(row[: max(0, len(row) - size + 1)] == row[size - 1 :])
                token = np.where(kind == _LITERAL, value, _PLACEHOLDERS[kind])
                count = np.r_[0, np.cumsum(kind == _LITERAL)]
                if full_names:
                    joined = np.r_[0, np.cumsum(opener & (kind == _NAME))]
                    at = at[joined[at + size] > joined[at]]
                opener = opener & (kind == _LITERAL)
                free = np.r_[0, np.cumsum(opener)]
                plain = count[at + size] - count[at]
                place = lambda at: np.searchsorted(places, heads[at]) - np.searchsorted(w.row[places], row[at])
                if not full_names:
                    exact = at[2 * (plain - free[at + size] + free[at]) < size]
                    h = mix(sum((value[exact + k] * weights[k] for k in range(size)), np.zeros(len(exact), np.uint64)))
                    keep = _held_by(wanted, h)
                    exact, h = exact[keep], h[keep]
                    none = np.zeros((len(h), size), np.uint64)
                    yield rows(batch.column(0), row[exact] + w.first_row, h, place(exact), none, np.ones(len(h), bool), True)
                at, plain = at[2 * plain >= size], plain[2 * plain >= size]
                at, h, named = _readings(token, opener, plain, at, weights)
                keep = _held_by(wanted, h)
                at, h, named = at[keep], h[keep], named[keep]
                cells = at[:, None] + span
                kinds = np.where((named[:, None] >> span) & 1 == 1, _NAME, kind[cells])
                slots = np.where(kinds == _LITERAL, np.uint64(0), value[cells] & ~np.uint64(3) | kinds.astype(np.uint64))
                sure = count[at + size] - count[at] - free[at + size] + free[at]
                yield rows(batch.column(0), row[at] + w.first_row, h, place(at), slots, 2 * sure < size, False)


def _membership(item_windows: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds every window of the items (and some others)."""
    words_ = FILTER_BITS // 64
    cell = F.pmod(F.shiftrightunsigned("window", 6), F.lit(words_))
    bit = F.expr("shiftleft(1L, int(window & 63))")
    bitmap = np.zeros(words_, np.int64)
    for r in item_windows.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits")).collect():
        bitmap[r.cell] = r.bits
    return bitmap.view(np.uint64)


def _contradicting(windows_: str) -> Column:
    """Changes of a name or unit for which another change of it is more frequent."""
    moves = F.flatten(F.transform(windows_, lambda w: F.filter(w["changes"], lambda c: c["slots"].bitwiseAND(3) != _NUMBER)))
    counted = F.transform(
        F.array_distinct(moves), lambda c: F.struct(F.size(F.filter(moves, lambda m: m == c)).alias("n"), c.alias("change"))
    )
    beaten = F.filter(counted, lambda c: F.exists(counted, lambda d: (d["change"]["slots"] == c["change"]["slots"]) & (d > c)))
    return F.transform(beaten, lambda c: c["change"])


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 5, coverage: float = 0.8) -> DataFrame:
    """Pairs ``doc_id, item_id, coverage, changed_slots`` of documents and the items in them.

    ``coverage`` is the share of the item's windows that the document holds without
    contradicting placeholders; pairs below the given share are left out. ``changed_slots`` counts the
    item's numbers, names and units that read otherwise in the windows that were matched.

    Windows in which placeholders outnumber plain words are compared word for word, and
    count only where that raises the coverage. An item shorter than ``window`` tokens is
    found wherever its words stand in a row; one of a single word is in every document with
    that word. Null and empty texts hold nothing. Repeated rows change nothing. Rows with a null id are not judged.
    """
    units = _unit_hashes()
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").filter("id is not null")
    item_windows = items.mapInArrow(lambda b: _template_windows(b, window, None, units), _SCHEMA).distinct().checkpoint()
    wanted = _membership(item_windows)
    lengths = [r.short for r in item_windows.filter("short > 0").select("short").distinct().collect()]
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    found = docs.mapInArrow(lambda b: _template_windows(b, window, wanted, units, lengths), _SCHEMA).select(
        F.col("id").alias("doc_id"), "window", F.col("at").alias("doc_at"), F.col("slots").alias("doc_slots")
    )
    items = item_windows.withColumnRenamed("id", "item_id")
    changes = F.filter(F.arrays_zip("slots", "doc_slots"), lambda s: s["slots"] != s["doc_slots"])
    aligned = (
        found.join(items, "window")
        .groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("at")).alias("shift"))
        .agg(F.collect_set(F.struct("at", changes.alias("changes"))).alias("windows"))
        .withColumn("wrong", _contradicting("windows"))
        .withColumn("windows", F.filter("windows", lambda w: ~F.arrays_overlap(w["changes"], F.col("wrong"))))
    )
    places = items.groupBy("item_id").agg(
        F.collect_set("at").alias("all"),
        F.collect_set(F.when(~F.col("literal"), F.col("at"))).alias("templates"),
        F.collect_set(F.when(F.col("dense"), F.col("at"))).alias("dense"),
    )
    changed = F.size(F.array_distinct(F.flatten("windows.changes")))
    # Names on all sides can leave too few plain words: held neighbours then speak for a window.
    between = F.filter("dense", lambda at: F.exists("held", lambda a: (a < at) & F.exists("held", lambda b: (b > at) & (b - a <= window))))
    share = lambda places: F.try_divide(F.size(F.array_intersect("held", places)), F.size(places))
    return (
        aligned.withColumn("changed", changed)
        .groupBy("doc_id", "item_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("windows.at"))).alias("held"), F.max("changed").alias("changed_slots"))
        .join(places, "item_id")
        .withColumn("held", F.array_union("held", between))
        .withColumn("coverage", F.greatest(share("all"), share("templates")))
        .filter(F.col("coverage") >= coverage)
        .select("doc_id", "item_id", "coverage", "changed_slots")
    )


def remove_leaks(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return documents.join(find_leaks(documents, benchmark, **settings).select("doc_id").distinct(), "doc_id", "left_anti").select(
        documents.columns
    )


def document_leaks(spark, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in the texts of ``documents``."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
