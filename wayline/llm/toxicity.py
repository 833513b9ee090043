"""Toxicity: a support vector machine on a gap-tolerant string kernel of words.

The kernel compares two strings by their common three-letter subsequences, each weighted
by ``DECAY`` to the power of the letters it spans, so an insult keeps most of its weight
when letters are put between its own. Signs inside a word are dropped and runs of single
letters joined first, so ``i-d-i-o-t`` and ``i d i o t`` read as one word. Nyström
landmarks give each word a short feature vector for a linear machine. As the kernel is a
product of subsequence weights, the trained machine folds into one table of weights by
subsequence, which scores whole texts in vectorised passes.

A sentence is as toxic as its worst word, a document as its worst sentence. Training
starts from labelled documents: in a toxic one, the machine itself picks the sentence
parts that carry the label, and is trained again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.text_arrays import chunks, lower_bytes

MAX_TRAINING_ROWS = 6_000
DECAY = 0.7
LANDMARKS = 256
# Share of toxic documents among those with a word or stem, for it to carry a label.
MIN_PURITY = 0.8
_GAPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
_LETTERS = 64
_START = 61

# Codes: a to z, digits, and the bytes of other letters; 0 for everything else.
_CODE = np.zeros(256, np.int32)
_CODE[97:123] = np.arange(1, 27)
_CODE[48:58] = 27
_CODE[128:192] = 28 + np.arange(64) % 32
_CODE[192:] = 60
_CODE[0xC3] = 0  # the second byte tells accented Latin letters apart


_SIGNS = re.compile(r"[^\w\s]|_")
_SPACED = re.compile(r"(?<!\S)\w(?:\s+\w(?!\S))*(?!\S)")


class Strings:
    """The words of some texts as letter codes, and their subsequences."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        low = lower_bytes(data)
        code = _CODE[low]
        space = (data == 32) | ((data >= 9) & (data <= 13))
        row_start = np.zeros(len(data), bool)
        row_start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        breaks = space | row_start
        at = np.flatnonzero(code)
        word = np.cumsum(breaks)[at]
        heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(at) else at
        row = np.searchsorted(offsets, at[heads], "right") - 1
        size = np.diff(np.r_[heads, len(at)])
        single = (size == 1) & np.r_[False, (size[1:] == 1) & (size[:-1] == 1) & (row[1:] == row[:-1])][: len(size)]
        heads, self.row = heads[~single], row[~single]
        # Each string starts with a mark, so that a stem counts for more at its place.
        self.size = np.diff(np.r_[heads, len(at)]) + 1
        self.string = np.repeat(np.arange(len(heads)), self.size)
        self.code = np.full(len(self.string), _START, np.int32)
        letter = np.ones(len(self.string), bool)
        letter[heads + np.arange(len(heads))] = False
        self.code[letter] = code[at]
        # Norm of a string of this length whose subsequences all differ.
        length = np.arange(int(self.size.max(initial=0)) + 1)
        norm = sum(np.maximum(length - b, 0) * DECAY ** (2 * (b + 1)) for _, b in _GAPS)
        self.norm = np.sqrt(np.maximum(norm, DECAY**6))[self.size]

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """(string, code of the three letters, weight) by gap pattern."""
        c, s = self.code, self.string
        for a, b in _GAPS:
            n = len(c) - b
            if n > 0:
                inside = s[b:] == s[:n]
                yield s[:n][inside], ((c[:n] * _LETTERS + c[a : a + n]) * _LETTERS + c[b:])[inside], DECAY ** (b + 1)

    def scores(self, table: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.row))
        for string, triple, weight in self.subsequences():
            total += weight * np.bincount(string, table[triple], len(total))
        return total / self.norm


def _features(names: np.ndarray, columns: np.ndarray, width: int) -> np.ndarray:
    """Normalised subsequence weights of some strings, in the given table columns."""
    strings = _pack(list(names))
    out = np.zeros(len(names) * width, np.float32)
    for string, triple, weight in strings.subsequences():
        known = columns[triple] >= 0
        np.add.at(out, string[known] * width + columns[triple[known]], np.float32(weight))
    return out.reshape(len(names), width) / strings.norm[:, None]


def _train(x: np.ndarray, y: np.ndarray, weight: np.ndarray, l2: float = 1e-4) -> np.ndarray:
    """Linear squared-hinge machine by Newton steps; the last column of ``x`` is constant."""
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), l2 * weight.sum())
    for _ in range(30):
        inside = y * (x @ w) < 1
        part, pull = x[inside], weight[inside][:, None]
        new = np.linalg.solve((part * pull).T @ part + np.diag(penalty), (part * pull).T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


class Machine:
    """Subsequence weights, and the slope and shift that turn a margin into a probability."""

    def __init__(self, table: np.ndarray, slope: float, shift: float):
        self.table, self.slope, self.shift = table, slope, shift

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The highest word score of each text; -10 for a text without words."""
        out = np.full(len(texts), -10.0)
        for first, data, offsets in chunks(texts):
            s = Strings(data, offsets)
            np.maximum.at(out, first + s.row, s.scores(self.table))
        return out

    def predict(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -30, 30)))


def fit(texts: list[str | None], toxic: np.ndarray, rounds: int = 3, seed: int = 5) -> Machine:
    """Train on documents and their labels (0 or 1).

    Without documents of both labels every text scores the smoothed share of label 1.
    """
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    if len(np.unique(toxic)) < 2:
        return Machine(np.zeros(_LETTERS**3), 0.0, float(np.log(share / (1 - share))))
    # Distinct words with the number of toxic and of clean documents they stand in.
    found = [_distinct(text) for text in texts]
    size = np.array([len(f) for f in found])
    word, names = pd.factorize(np.array([w for f in found for w in f], object))
    if not len(names):
        return Machine(np.zeros(_LETTERS**3), 0.0, float(np.log(share / (1 - share))))
    in_toxic = np.repeat(toxic == 1, size)
    bad, clean = np.bincount(word[in_toxic], minlength=len(names)), np.bincount(word[~in_toxic], minlength=len(names))
    strings = _pack(list(names))
    rng = np.random.default_rng(seed)
    members = [m for m, label in zip(np.split(word, np.cumsum(size)[:-1]), toxic) if label and len(m)]
    score = _stem_evidence(strings, bad, clean)
    weights = np.zeros(_LETTERS**3)
    for _ in range(rounds):
        # The words that carry each toxic document's label; unclear documents wait.
        chosen = np.unique([m[score[m].argmax()] for m in members if score[m].max() > 0])
        chosen = chosen[bad[chosen] >= MIN_PURITY * (bad + clean)[chosen]] if len(chosen) else chosen.astype(int)
        pool = np.flatnonzero(clean > 0)
        hard = pool[np.argsort(-score[pool])[:4000]]
        common = pool[np.argsort(-clean[pool], kind="stable")[:2000]]
        negative = np.unique(np.r_[hard, common, rng.choice(pool, min(6000, len(pool)), replace=False)])
        if not len(chosen) or not len(negative):
            break
        half = LANDMARKS // 2
        strong = chosen[np.argsort(-bad[chosen], kind="stable")[:half]]
        marks = np.r_[strong, hard[: half // 2], rng.choice(negative, min(half // 2, len(negative)), replace=False)]
        columns = np.full(_LETTERS**3, -1)
        used = np.unique(np.concatenate([t for _, t, _ in _pack(list(names[marks])).subsequences()]))
        columns[used] = np.arange(len(used))
        z = _features(names[marks], columns, len(used))
        value, vector = np.linalg.eigh((z @ z.T).astype(float))
        keep = value > 1e-6 * max(value.max(), 1e-9)
        root = z.T @ (vector[:, keep] / np.sqrt(value[keep]))
        rows = np.r_[chosen, negative]
        x = np.concatenate([
            _features(names[part], columns, len(used)) @ root for part in np.array_split(rows, len(rows) // 1000 + 1)
        ])
        y = np.r_[np.ones(len(chosen)), -np.ones(len(negative))]
        pull = np.r_[np.full(len(chosen), len(negative) / len(chosen) / 2), np.ones(len(negative))]
        w = _train(np.c_[x, np.ones(len(x))], y, pull)
        weights = np.zeros(_LETTERS**3)
        weights[used] = root @ w[:-1]
        score = strings.scores(weights) + w[-1]
    machine = Machine(weights, 1.0, 0.0)
    margins = machine.margins(pa.array(texts, pa.large_string()))
    machine.slope, machine.shift = _calibrate(margins, toxic)
    return machine


def _stem_evidence(strings: Strings, bad: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """How surely the best stem of each word marks toxic documents; at most 0 if it may not.

    Stems are runs of 4 to 6 letters. The evidence is the logarithm of how unlikely their
    share of toxic documents is by chance, less what the best of so many stems reaches.
    """
    share = bad.sum() / max(1, bad.sum() + clean.sum())
    best = np.full(len(bad), -1.0)
    for length in (4, 5, 6):
        n = len(strings.code) - length + 1
        if n <= 0:
            continue
        stem = np.zeros(n, np.int64)
        for k in range(length):
            stem = stem * _LETTERS + strings.code[k : k + n]
        inside = strings.string[:n] == strings.string[length - 1 :]
        word = strings.string[:n][inside]
        stem, names = pd.factorize(stem[inside])
        hit, total = np.bincount(stem, bad[word], len(names)), np.bincount(stem, (bad + clean)[word], len(names))
        rate = np.clip(hit / total, 1e-9, 1 - 1e-9)
        surprise = total * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
        surprise = np.where(rate >= MIN_PURITY, surprise - np.log(len(names) + 1) - 2, -1.0)
        np.maximum.at(best, word, surprise[stem])
    return best


def _distinct(text: str | None) -> list[str]:
    """Distinct words as the scorer reads them."""
    plain = _SIGNS.sub("", (text or "").lower())
    out = {w for w in plain.split() if len(w) > 1}
    out.update("".join(run.split()) for run in _SPACED.findall(plain))
    return sorted(out)


def _pack(strings: list[str]) -> Strings:
    """One text per string, so that strings and rows have the same numbers."""
    array = pa.array(strings, pa.large_string())
    data = np.frombuffer(array.buffers()[2], np.uint8)
    return Strings(data, np.frombuffer(array.buffers()[1], np.int64)[: len(strings) + 1])


def _calibrate(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic fit of label on margin, with labels pulled in as in Platt's method."""
    high, low = (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2)
    target, x = np.where(y == 1, high, low), np.c_[np.maximum(margin, -2), np.ones(len(y))]
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        w += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def train_on_labels(
    documents: DataFrame, labels: DataFrame, held_out: Column | None = None, max_training_rows: int = MAX_TRAINING_ROWS
) -> Machine:
    """A machine from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of documents not held out.

    At most ``max_training_rows`` documents are used: up to half of them toxic, picked by a
    hash of the id. Null labels teach nothing.
    """
    known = labels.filter(F.col("toxic").isNotNull() & (F.lit(True) if held_out is None else ~held_out))
    known = known.select(F.col("doc_id").alias("_id"), "toxic").distinct()
    half = max_training_rows // 2
    picked = known.filter("toxic = 1").orderBy(F.xxhash64("_id"), "_id").limit(half).unionAll(
        known.filter("toxic = 0").orderBy(F.xxhash64("_id"), "_id").limit(half)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("_id", "text", "toxic")
    # The documents are gathered and the machine trained in a task: only its weights come back.
    trained = sample.groupBy().applyInPandas(_trained, "weights binary, slope double, shift double").first()
    if trained is None:
        return fit([], np.zeros(0, int))
    return Machine(np.frombuffer(trained.weights), trained.slope, trained.shift)


def _trained(rows: pd.DataFrame) -> pd.DataFrame:
    """The machine of some labelled documents as one row."""
    rows = rows.sort_values("_id")
    machine = fit(rows["text"].tolist(), rows["toxic"].to_numpy(int))
    return pd.DataFrame({"weights": [machine.table.tobytes()], "slope": [machine.slope], "shift": [machine.shift]})


def score_texts(documents: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id, score`` of every document: the probability that it is toxic.

    Null and empty texts score as texts without words. Repeated rows give repeated results.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(machine.predict(b.column(1)))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_clean(documents: DataFrame, machine: Machine, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    text = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(machine.predict(b.column(text)) < threshold))

    return documents.mapInArrow(clean, documents.schema)


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from three quarters of ``labels``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    machine = train_on_labels(documents, spark.read.parquet(f"{data_dir}/labels.parquet"), held_out)
    return score_texts(documents, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
