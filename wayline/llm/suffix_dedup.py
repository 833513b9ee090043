"""Removal of long byte strings that occurred before, exact to the byte.

Every window of ``length`` bytes belongs to the least hash of the short byte strings inside
it, so equal windows always belong to the same key. Neighbouring windows with one key form
a segment. Segments are shuffled by key as fixed-size rows; a segment equal to an earlier
one is a repetition as a whole. Only segments that share a key with a different one, or
that may repeat themselves, are compared on their bytes, in buckets of bounded size: a two-stage suffix sort (sort the
suffixes that are smaller than their successors, induce the others by bucket scans)
brings equal windows together, and adjacent common prefixes of ``length`` bytes mark them.
A key with more segments than a bucket may hold, as of a phrase that stands in very many
different texts, is not put in a bucket: its windows are shuffled one by one by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.id_filter import possible_matches
from wayline.llm.text_arrays import chunks, mix, powers

SEED_BYTES = 24
BUCKET_SEGMENTS = 30_000
_BASE = np.uint64(0xD1342543DE82EF95)
_BASE_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))
_LONGEST_RUN = 255
_LAST = (1 << 63) - 1


def _sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    """Least value of each run of ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        h = np.minimum(h[:-step], h[step:])
        have += step
    return h


def _recurring(seeds: np.ndarray, key: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Segments in which the seed that gives the key stands twice, so that they may repeat
    themselves."""
    width = len(seeds) - len(key) + 1
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(~_sliding_min(~np.r_[edge, key, edge], width) == seeds)
    twice = np.flatnonzero(seeds[chosen[1:]] == seeds[chosen[:-1]])
    first, second = chosen[twice], np.r_[chosen[twice + 1], np.iinfo(np.int64).max]
    return second[np.searchsorted(first, at)] < at + size + width - 1


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    seed = min(SEED_BYTES, length)
    for batch in batches:
        for first, data, offsets in chunks(batch.column(2)):
            n = len(data) - length + 1
            if n <= 0:
                continue
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
            inverse = powers(_BASE_INVERSE, len(data) + 1)
            seeds = mix((sums[seed:] - sums[:-seed]) * inverse[: len(data) - seed + 1])
            key = _sliding_min(seeds, length - seed + 1)
            fits = np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n) >= length
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
            opens = np.r_[True, (key[1:] != key[:-1]) | (row[1:] != row[:-1]) | (fits[1:] != fits[:-1])]
            at = np.flatnonzero(opens)
            size = np.diff(np.r_[at, n])
            at, size = at[fits[at]], size[fits[at]]
            # Long runs, as in text that repeats itself, are cut to pieces.
            pieces = -(-size // _LONGEST_RUN)
            part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            at, size = np.repeat(at, pieces) + part * _LONGEST_RUN, np.repeat(size, pieces) - part * _LONGEST_RUN
            size = np.minimum(size, _LONGEST_RUN)
            digest = mix((sums[at + size + length - 1] - sums[at]) * inverse[at] + size.astype(np.uint64))
            document = pa.array(first + row[at])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key[at].view(np.int64)),
                    pa.array(digest.view(np.int64)),
                    batch.column(0).take(document),
                    batch.column(1).take(document),
                    pa.array((at - offsets[row[at]]) * 256 + size),
                    pa.array(_recurring(seeds, key, at, size)),
                ],
                ["key", "digest", "id", "twin", "place", "recurs"],
            )


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments of each document."""
    for batch in batches:
        out: list[tuple] = []
        for i in range(batch.num_rows):
            text, doc, twin = (batch.column(c)[i].as_py() for c in ("text", "id", "twin"))
            text = text.encode()
            for s in batch.column("parts")[i].as_py():
                start, size = divmod(s["place"], 256)
                out.append((s["bucket"], doc, twin, start, text[start : start + size + length - 1]))
        *numbers, part = zip(*out) if out else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(n, pa.int64()) for n in numbers), pa.array(part, pa.binary())], ["bucket", "id", "twin", "start", "part"]
        )


def _single_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Two hashes and the place of every window of the given parts.

    So many windows meet in one shuffle that a single 64-bit hash would not tell all apart.
    """
    for batch in batches:
        parts = batch.column("part").cast(pa.large_binary())
        if not len(parts):
            continue
        offsets = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset : parts.offset + len(parts) + 1]
        data = np.frombuffer(parts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        row = np.repeat(np.arange(len(parts)), np.diff(offsets))
        at = np.flatnonzero(offsets[row + 1] - np.arange(len(data)) >= length)
        hashes = []
        for values in (data.astype(np.uint64) + np.uint64(1), mix(data.astype(np.uint64) + np.uint64(1))):
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(values * powers(_BASE, len(data)), out=sums[1:])
            h = mix((sums[at + length] - sums[at]) * powers(_BASE_INVERSE, len(data) + 1)[at])
            hashes.append(pa.array(h.view(np.int64)))
        row = row[at]
        start = pa.array(batch.column("start").to_numpy()[row] + at - offsets[row])
        documents = [batch.column(c).take(pa.array(row)) for c in ("id", "twin")]
        yield pa.RecordBatch.from_arrays([*hashes, *documents, start], ["window", "check", "id", "twin", "start"])


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` (bytes) ordered by at least their first ``depth`` bytes.

    Suffixes that agree on these bytes stand together in any order.
    """
    text = np.r_[text, np.uint8(0)]
    n = len(text)
    words = _words_at(text, depth)
    after = np.r_[text[1:], np.uint8(255)]
    direct = np.flatnonzero(text <= after)
    # Stage one: sort by eight bytes at a time, going on only with those still tied.
    order = direct[np.argsort(words[direct], kind="stable")]
    tied = np.r_[words[order][1:] == words[order][:-1], False]
    for skip in range(8, depth, 8):
        inside = tied | np.r_[False, tied[:-1]]
        at = np.flatnonzero(inside)
        if not len(at):
            break
        group = np.cumsum(~np.r_[False, tied[:-1]])[at]
        value = words[order[at] + skip]
        rank = np.lexsort((value, group))
        order[at] = order[at][rank]
        value, group = value[rank], group[rank]
        still = np.r_[(value[1:] == value[:-1]) & (group[1:] == group[:-1]), False]
        tied[at] = still
    # Stage two: a suffix larger than its successor follows its successor's order.
    bounds = np.searchsorted(text[order], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    result = []
    for c in range(256):
        bucket = np.concatenate([*induced[c], order[bounds[c] : bounds[c + 1]]])
        result.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > c]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            heads = np.flatnonzero(np.r_[True, np.diff(text[before].astype(np.int16)) != 0])
            for part in np.split(before, heads[1:]):
                induced[text[part[0]]].append(part)
    order = np.concatenate(result)
    return order[order < n - 1]


def _words_at(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number."""
    words = np.r_[text, np.zeros(depth + 8, np.uint8)].astype(np.uint64)
    for step in (1, 2, 4):
        words = (words[:-step] << np.uint64(8 * step)) | words[step:]
    return words


def repeated_windows(text: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Positions in ``valid`` whose next ``length`` bytes also start at an earlier one."""
    order = suffix_order(text, length)
    order = order[valid[order]]
    if len(order) < 2:
        return order[:0]
    words = _words_at(text, length)
    a, b = order[:-1], order[1:]
    same = np.ones(len(a), bool)
    for skip in range(0, length, 8):
        spare = np.uint64(8 * max(0, skip + 8 - length))
        at = np.flatnonzero(same)
        same[at] = (words[a[at] + skip] >> spare) == (words[b[at] + skip] >> spare)
    heads = np.flatnonzero(np.r_[True, ~same])
    first = np.minimum.reduceat(order, heads)
    return np.sort(order[order != np.repeat(first, np.diff(np.r_[heads, len(order)]))])


def _compare(table: pa.Table, length: int) -> pa.Table:
    place = ["id", "twin", "start"]
    # A row that was given twice brings its parts twice.
    table = table.group_by(place).aggregate([("part", "min")]).sort_by([(c, "ascending") for c in place]).rename_columns([*place, "part"])
    parts = table.column("part").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset : parts.offset + len(parts) + 1]
    text = np.frombuffer(parts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    ends = np.repeat(offsets[1:], np.diff(offsets))
    again = repeated_windows(text, ends - np.arange(len(text)) >= length, length)
    row = np.searchsorted(offsets, again, "right") - 1
    opens = np.flatnonzero(np.r_[True, (np.diff(again) != 1) | (np.diff(row) != 0)]) if len(again) else again
    closes = np.r_[opens[1:], len(again)][: len(opens)] - 1
    shift = table.column("start").to_numpy()[row[opens]] - offsets[row[opens]]
    return pa.table({
        "id": table.column("id").to_numpy()[row[opens]],
        "twin": table.column("twin").to_numpy()[row[opens]],
        "start": again[opens] + shift,
        "end": again[closes] + shift + length,
    })


def split_crowded(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The segments whose keys fit into a bucket, and the others."""
    crowded = segments.groupBy("key").count().filter(F.col("count") > BUCKET_SEGMENTS).select("key").checkpoint()
    return segments.join(crowded, "key", "left_anti"), segments.join(crowded, "key", "left_semi")


def _numbered(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc_id, text`` with the order of documents: by ``id``, null last, then by ``twin``,
    a hash of the text."""
    doc_id = F.col(id_column).cast("long")
    return documents.select(
        doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(_LAST)).alias("id"), F.xxhash64(text_column).alias("twin"), F.col(text_column).alias("text")
    )


def repeated_ranges(
    documents: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Byte ranges ``id, twin, start, end`` covered by strings of ``length`` bytes that also
    start earlier: in an earlier document, or before in the same one.

    Ranges of a document may overlap. Texts are UTF-8 bytes; null and short texts have no
    range. Documents come in the order of their ids, those with a null id last (as the largest
    number), and different texts with one id in the order of ``twin``, a hash of the text.
    Rows with equal ids and texts are one document, and never repetitions of each other.
    """
    docs = _numbered(documents, id_column, text_column).select("id", "twin", "text").filter(F.octet_length("text") >= length)
    segments = docs.mapInArrow(lambda b: _segments(b, length), "key long, digest long, id long, twin long, place long, recurs boolean")
    in_key, at = Window.partitionBy("key"), F.struct("id", "twin", "place")
    equal = Window.partitionBy("key", "digest").orderBy("id", "twin", "place")
    marked = (
        segments.repartition("key")
        .withColumn("again", F.first(at).over(equal) != at)
        .withColumn("differs", F.min("digest").over(in_key) != F.max("digest").over(in_key))
        .filter("again or differs or recurs")
        .select("key", "id", "twin", "place", "again")
        .checkpoint()
    )
    start = F.expr("place div 256")
    whole = marked.filter("again").select("id", "twin", start.alias("start"), (start + F.expr("place % 256") + length - 1).alias("end"))
    unsure = marked.filter("not again")
    buckets = unsure.count() // BUCKET_SEGMENTS + 1

    def cut(segments: DataFrame) -> DataFrame:
        parts = segments.groupBy("id", "twin").agg(
            F.collect_set(F.struct(F.pmod("key", F.lit(buckets)).alias("bucket"), "place")).alias("parts")
        )
        return possible_matches(docs, segments).join(parts, ["id", "twin"]).mapInArrow(
            lambda b: _cut(b, length), "bucket long, id long, twin long, start long, part binary"
        )

    fitting, crowded = split_crowded(unsure)
    partly = cut(fitting).groupBy("bucket").applyInArrow(lambda t: _compare(t, length), "id long, twin long, start long, end long")
    if crowded.isEmpty():
        return whole.unionAll(partly)
    single = cut(crowded).mapInArrow(lambda b: _single_windows(b, length), "window long, check long, id long, twin long, start long").checkpoint()
    at = F.struct("id", "twin", "start")
    first = single.groupBy("window", "check").agg(F.min(at).alias("first"), F.max(at).alias("last")).filter("first != last").drop("last")
    again = single.join(first, ["window", "check"]).filter(at != F.col("first"))
    return whole.unionAll(partly).unionAll(again.select("id", "twin", "start", (F.col("start") + length).alias("end")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            data, kept, at, spans = (text or "").encode(), [], 0, 0
            reach = -1
            for r in sorted((r["start"], r["end"]) for r in ranges or ()):
                if r[0] > reach:
                    kept.append(data[at : r[0]])
                    spans += 1
                reach = at = max(reach, r[1])
            kept.append(data[at:])
            rest = b"".join(kept)
            out.append((len(data), len(data) - len(rest), spans, rest))
        size, removed, spans, rest = zip(*out) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(rest, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_strings(
    documents: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Documents without the strings of ``length`` bytes that occurred before.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: the bytes left (a cut may fall
    inside a character), how many went and in how many separate runs. Null texts count as
    empty. Every row is in the result; rows with equal ids and texts get the same one.
    """
    ranges = repeated_ranges(documents, length, id_column, text_column).groupBy("id", "twin").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )
    return (
        _numbered(documents, id_column, text_column).join(ranges, ["id", "twin"], "left").select("doc_id", "text", "ranges")
        .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def document_repetitions(spark, data_dir: str) -> DataFrame:
    """What stays of each text of ``documents`` once repeated 100-byte strings are removed."""
    kept = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
