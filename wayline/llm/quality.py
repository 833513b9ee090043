"""Text quality: histogram gradient-boosted trees over statistics of each document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.text_arrays import words

MAX_TRAINING_ROWS = 20_000

_CLASS = np.full(256, 7, np.int64)  # other signs
for _k, _chars in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9), (10, 13), b".,;:'\"()-", b"!?")):
    _CLASS[list(_chars)] = _k
_CLASS[128:192], _CLASS[192:] = 8, 9
_CLASSES = 10
_FEATURES = _CLASSES + 10
_DRAWS = 1 << 40


def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: shares of character classes, word lengths, repetition of words and lines."""
    for batch in batches:
        for w in words(batch.column(1)):
            n = np.diff(w.offsets)
            row = np.repeat(np.arange(w.rows), n)
            share = np.bincount(row * _CLASSES + _CLASS[w.data], minlength=w.rows * _CLASSES).reshape(-1, _CLASSES)
            lines = share[:, 4] + 1
            count = np.bincount(w.row, minlength=w.rows)
            some = np.maximum(count, 1)
            length = (w.end - w.start).astype(float)
            mean = np.bincount(w.row, length, w.rows) / some
            square = np.bincount(w.row, length**2, w.rows) / some
            order = np.lexsort((w.hash, w.row))
            h, r = w.hash[order], w.row[order]
            opens = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (r[1:] != r[:-1])]) if len(h) else order
            times = np.diff(np.r_[opens, len(h)])
            most = np.zeros(w.rows)
            np.maximum.at(most, r[opens], times)
            follows = w.row[1:] == w.row[:-1]
            same = np.bincount(w.row[1:][follows & (w.hash[1:] == w.hash[:-1])], minlength=w.rows)
            skip = (w.row[5:] == w.row[:-5]) & (w.hash[5:] == w.hash[:-5])
            cycle = np.bincount(w.row[5:][skip], minlength=w.rows)
            gap = np.bincount(w.row[1:][follows], (w.start[1:] - w.end[:-1])[follows], w.rows) / some
            columns = [
                np.log1p(n), np.log1p(count), *(share / np.maximum(n, 1)[:, None]).T, count / lines, mean,
                np.sqrt(np.maximum(square - mean**2, 0)), np.bincount(r[opens], minlength=w.rows) / some,
                most / some, same / some, cycle / some, gap,
            ]
            flat = np.stack(columns, 1).astype(np.float64)
            offsets = pa.array(np.arange(w.rows + 1, dtype=np.int32) * flat.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(w.first_row, w.rows), pa.ListArray.from_arrays(offsets, pa.array(flat.reshape(-1)))],
                ["doc_id", "features"],
            )


@dataclass
class Trees:
    """Complete binary trees of one depth in flat arrays: node k has children 2k+1, 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``; all rows descend at once."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, l2: float = 1.0
) -> Trees:
    """Boosting on the logistic loss; splits are read off gradient histograms.

    Without rows of both labels the model returns the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base, nodes = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((0, nodes), int), np.zeros((0, nodes)), np.zeros((0, nodes + 1)), base)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    code = np.stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(x.shape[1])], 1)
    score, built = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = p - y, p * (1 - p)
        feature, threshold = np.zeros(nodes, int), np.full(nodes, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            for f in range(x.shape[1]):
                cell = (node - first) * bins + code[:, f]
                left_g = np.bincount(cell, g, width * bins).reshape(width, bins).cumsum(1)
                left_h = np.bincount(cell, h, width * bins).reshape(width, bins).cumsum(1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                gain = left_g**2 / (left_h + l2) + (all_g - left_g) ** 2 / (all_h - left_h + l2) - all_g**2 / (all_h + l2)
                gain[(left_h < 1e-3) | (all_h - left_h < 1e-3)] = 0
                at = gain[:, :-1].argmax(1)
                top = gain[np.arange(width), at]
                better = top > best
                best[better] = top[better]
                feature[first : first + width][better] = f
                threshold[first : first + width][better] = edges[at[better], f]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        slot = node - nodes
        leaf = -rate * np.bincount(slot, g, nodes + 1) / (np.bincount(slot, h, nodes + 1) + l2)
        score += leaf[slot]
        built.append((feature, threshold, leaf))
    return Trees(*(np.stack(part) for part in zip(*built)), base)


def score_quality(
    documents: DataFrame, labels: DataFrame, held_out: Column, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    The model learns from ``labels`` (``doc_id``, ``quality`` 0 or 1) of documents for which
    ``held_out`` (a condition on ``doc_id``) is false, at most ``max_training_rows`` of them,
    picked by a hash of the id. Null texts count as empty ones; an empty text gets a score
    like any other. Rows with null labels teach nothing; without any label all scores are 0.5.
    Repeated rows teach once and give repeated results. Without documents there are no results.
    """
    features = documents.select("doc_id", "text").mapInArrow(statistics, "doc_id long, features array<double>").checkpoint()
    known = labels.filter(~held_out & F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    # Labels are picked before they meet the features, so that no more than the sample is sent on.
    share = min(1.0, max_training_rows / max(known.count(), 1))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(_DRAWS)) < int(share * _DRAWS))
    rows = picked.join(features, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "features")
    sample = rows.limit(max_training_rows).toPandas()
    x = np.array(sample["features"].tolist(), float).reshape(len(sample), _FEATURES)
    model = fit_trees(x, sample["quality"].to_numpy(float))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column("features").flatten().to_numpy().reshape(b.num_rows, -1)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.predict(x))], ["doc_id", "score"])

    return features.mapInArrow(predict, "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from two thirds of ``labels``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"), held_out)
