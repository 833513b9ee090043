"""Near-duplicate documents: a Jaccard join of word n-gram sets through MinHash bands.

1. Each document gets a digest of its distinct word n-grams and MinHash band hashes.
   Documents with equal digests are copies; one of them stands for all.
2. Band hashes are shuffled. Documents that share one are tied to the least document of
   that band value, and ties are merged into candidate clusters: one tie per document and
   band, however large a cluster is.
3. The texts of each cluster are compared on their full n-gram sets, in blocks of bounded
   size, so a large cluster is spread over many tasks. Tasks return link counts and one
   tie per document, not pairs.

Work within a cluster of near copies that all differ grows with the square of their
number, because every pair is verified; what is shuffled back stays one row per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.text_arrays import mix, shingle_sets, words
from wayline.operators.graph import connected_components

BLOCK_DOCUMENTS = 512
_COLUMNS = 8192


def choose_bands(threshold: float, recall: float, max_hashes: int = 96) -> tuple[int, int]:
    """(bands, rows): the most selective bands that find a pair at ``threshold`` with
    probability ``recall`` and use at most ``max_hashes`` hash functions."""
    best = None
    for rows in range(1, max_hashes + 1):
        p = threshold**rows
        bands = 1 if p >= 1 else max(1, math.ceil(math.log(1 - recall) / math.log1p(-p)))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError("max_hashes is too small for this threshold and recall")
    return best


def _signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(11).integers(1, 1 << 63, bands * rows, dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        ids = batch.column(0)
        for w in words(batch.column(1)):
            row, h = shingle_sets(w, size)
            first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else row
            if not len(first):
                continue
            keys = np.empty((len(first), bands), np.uint64)
            for b in range(bands):
                key = np.full(len(first), b, np.uint64)
                for k in range(b * rows, (b + 1) * rows):
                    key = mix(key + np.minimum.reduceat(h * factors[k], first))
                keys[:, b] = key
            flat = pa.array(keys.reshape(-1).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * bands), flat)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(row[first] + w.first_row)),
                    pa.array(np.add.reduceat(h, first).view(np.int64)),
                    pa.array(np.add.reduceat(mix(h), first).view(np.int64)),
                    lists,
                ],
                ["id", "d1", "d2", "bands"],
            )


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of the given n-gram sets reach the Jaccard threshold."""
    n = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.full((2, 2), len(np.intersect1d(sets[0], sets[1], assume_unique=True)))
    else:
        _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = found[column] > 1
        row = np.repeat(np.arange(len(sets)), n)[shared]
        column = (np.cumsum(found > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)))
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
            at = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
            part = np.zeros((len(sets), _COLUMNS), np.float32)
            part[row[at], column[at] - low] = 1
            common += part @ part.T
    close = common >= threshold * (n[:, None] + n[None, :] - common) - 1e-9
    np.fill_diagonal(close, False)
    return close


def _verify(table: pa.Table, size: int, threshold: float) -> pa.Table:
    """Links of each document of a group of clusters (or of two blocks of one cluster)."""
    rows, h = [], []
    for w in words(table.column("text").combine_chunks()):
        r, s = shingle_sets(w, size)
        rows.append(r + w.first_row)
        h.append(s)
    row, h = np.concatenate(rows), np.concatenate(h)
    bounds = np.searchsorted(row, np.arange(table.num_rows + 1))
    ids, copies, cluster, block = (table.column(c).to_numpy() for c in ("id", "copies", "cluster", "block"))
    across = table.column("i")[0].as_py() != table.column("j")[0].as_py()
    _, unique = np.unique(ids, return_index=True)
    unique = unique[np.argsort(cluster[unique], kind="stable")]
    links, roots = np.zeros(table.num_rows, np.int64), ids.copy()
    for members in np.split(unique, np.flatnonzero(np.diff(cluster[unique])) + 1):
        if len(members) < 2:
            continue
        close = _similar([h[bounds[m] : bounds[m + 1]] for m in members], threshold)
        if across:
            close &= block[members][:, None] != block[members][None, :]
        links[members] = close @ copies[members]
        label = ids[members]
        while True:
            least = np.minimum(label, np.where(close, label[None, :], np.iinfo(np.int64).max).min(1))
            if (least == label).all():
                break
            label = least
        roots[members] = label
    return pa.table({"id": ids[unique], "links": links[unique], "root": roots[unique]})


def near_duplicate_classes(
    documents: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, class_id, links``.

    ``class_id`` is the least id among the documents tied to it by links, directly or
    through others; ``links`` counts the other documents whose distinct word
    ``ngram``-grams have a Jaccard similarity of ``threshold`` or more. A pair at the
    threshold is found with probability ``recall``, a closer one more surely.

    Documents shorter than ``ngram`` words have one n-gram, their whole text. Null texts
    and texts without words link to nothing and are classes of their own. Repeated rows
    count as copies. Rows with a null id get a null class and no links. Ids are integers.
    """
    bands, rows = choose_bands(threshold, recall)
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = docs.filter("id is not null").mapInArrow(
        lambda b: _signatures(b, ngram, bands, rows), "id long, d1 long, d2 long, bands array<long>"
    ).checkpoint()

    # Copies have equal band hashes, so any of them can lend its own.
    distinct = signed.groupBy("d1", "d2").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")
    ).checkpoint()
    banded = distinct.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    ties = banded.join(shared, "band").select(F.col("id").alias("a"), F.col("least").alias("b"))
    clusters = connected_components(ties).checkpoint()

    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int"))
    packs = max(1, clusters.count() // BLOCK_DOCUMENTS)
    members = (
        clusters.join(sizes, "component")
        .join(distinct.select(F.col("id").alias("node"), "copies"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("large", F.col("blocks") > 1)
        .withColumn("pack", F.when(F.col("large"), F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(packs))))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("node").alias("id"), "copies", F.col("component").alias("cluster"), "block", "large", "pack",
            F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        )
    )
    verified = (
        docs.join(members, "id")
        .groupBy("large", "pack", "i", "j")
        .applyInArrow(lambda t: _verify(t, ngram, threshold), "id long, links long, root long")
        .checkpoint()
    )
    classes = connected_components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = verified.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (
        distinct.select("id", "d1", "d2", "copies")
        .join(linked, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select("d1", "d2", F.coalesce("component", "id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
        .filter("links > 0")
    )
    found = signed.select("id", "d1", "d2").join(groups, ["d1", "d2"]).select("id", "class_id", "links").distinct()
    return docs.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def keep_one_per_class(documents: DataFrame, **settings) -> DataFrame:
    """The documents without near duplicates: the least id of each class stays.

    All columns are kept. Rows with a null id stay, without their repeated rows.
    """
    classes = near_duplicate_classes(documents, **settings)
    later = classes.filter("class_id <> doc_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def document_classes(spark, data_dir: str) -> DataFrame:
    """Near-duplicate classes and link counts of the ``documents`` table."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
