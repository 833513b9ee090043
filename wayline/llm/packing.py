"""Packing of tokenised documents into training sequences of near-equal length.

Documents become token ids with a separator at the end. A document longer than a sequence
fills whole sequences first; what is left of it is halved again and again, as small pieces
help to even out the rest. The loose pieces of some hundred documents at a time are then
dealt into windows by multiway differencing (Karmarkar and Karp): every piece starts as a
partial partition of its own, and the two partitions with the widest gap between their
fullest and emptiest window are merged, full windows onto empty ones, until one is left.
If a window exceeds the capacity, there have to be more windows.

All this happens where the documents are read. Nothing is shuffled, and a task holds the
pieces of two groups at most.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
GROUP_TOKENS = 1 << 19
LEAST_PIECE = 16
DOCUMENTS_AT_ONCE = 256

#: How the byte-level vocabulary splits text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def byte_tokenizer(ranks: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file; the id after the last is the end of a text."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def piece_lengths(tokens: int, capacity: int = CAPACITY, least: int = LEAST_PIECE) -> list[int]:
    """Lengths of a document's pieces in their order: whole sequences, then ever smaller ones.

    A document that fits into a sequence stays in one piece.
    """
    if tokens <= capacity:
        return [tokens]
    pieces, rest = [capacity] * (tokens // capacity), tokens % capacity
    while rest >= 2 * least:
        pieces.append(rest - rest // 2)
        rest //= 2
    return pieces + [rest] if rest else pieces


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, so that all windows get nearly the same sum."""
    follows = np.full(len(sizes), -1)
    heap, partitions = [], {}
    for piece, size in enumerate(sizes.tolist()):
        total, first = np.zeros(windows, np.int64), np.full(windows, -1)
        total[0], first[0] = size, piece
        # Per window, fullest first: its sum, and the first and last of its linked pieces.
        partitions[piece] = total, first, first
        heap.append((-size, piece))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, widest = heapq.heappop(heap)
        total, first, last = partitions.pop(widest)
        other = heap[0][1]
        total_b, first_b, last_b = (part[::-1] for part in partitions[other])
        both = (last >= 0) & (first_b >= 0)
        follows[last[both]] = first_b[both]
        total = total + total_b
        order = np.argsort(-total, kind="stable")
        partitions[other] = total[order], np.where(first >= 0, first, first_b)[order], np.where(last_b >= 0, last_b, last)[order]
        total = partitions[other][0]
        heapq.heapreplace(heap, (int(total[-1] - total[0]), other))
    window = np.zeros(len(sizes), np.int64)
    for number, piece in enumerate(partitions[heap[0][1]][1].tolist() if heap else ()):
        while piece >= 0:
            window[piece], piece = number, follows[piece]
    return window


def near_equal_windows(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The window of each piece, with the fewest windows found that all stay within capacity.

    The number of windows rises in doubling steps while one is too full; the last step is
    then halved to find where it began to be enough.
    """
    def fitting(windows: int) -> np.ndarray | None:
        window = differencing(sizes, windows)
        return window if np.bincount(window, sizes).max() <= capacity else None

    windows = max(-(-int(sizes.sum()) // capacity), int((sizes > capacity // 2).sum()), 1)
    step, found = 1, fitting(windows)
    while found is None:
        short, windows = windows, min(windows + step, len(sizes))
        step, found = 2 * step, fitting(windows)
        if found is not None:
            while windows - short > 1:
                between = (windows + short) // 2
                if (fewer := fitting(between)) is None:
                    short = between
                else:
                    windows, found = between, fewer
    return found


class _Pieces:
    """Pieces waiting to be packed, and the numbering of one task's sequences."""

    def __init__(self, first_sequence: int, capacity: int):
        self.sequence, self.capacity = first_sequence, capacity
        self.loose: list[tuple] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Take in a document; yields those of its pieces that fill a sequence."""
        start = 0
        for length in piece_lengths(len(ids), self.capacity):
            piece = doc_id, start, length, ids[start : start + length].tobytes(), len(ids)
            start += length
            if length == self.capacity:
                yield *piece, self.sequence, 0
                self.sequence += 1
            else:
                self.loose.append(piece)
                self.tokens += length

    def pack(self, least: int = 0) -> Iterator[tuple]:
        """Pack the oldest loose pieces with ``least`` tokens or more, all if it is 0."""
        sizes = np.array([piece[2] for piece in self.loose], np.int64)
        count = int(np.searchsorted(np.cumsum(sizes), least)) + 1 if least else len(sizes)
        group, self.loose = self.loose[:count], self.loose[count:]
        if not group:
            return
        window = near_equal_windows(sizes[:count], self.capacity)
        filled = np.zeros(window.max() + 1, np.int64)
        for piece, at in zip(group, window.tolist()):
            yield *piece, self.sequence + at, int(filled[at])
            filled[at] += piece[2]
        self.sequence += len(filled)
        self.tokens -= int(filled.sum())


def packed_pieces(documents: DataFrame, ranks: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with its token ids.

    ``documents`` has ``doc_id`` and ``text``; ``ranks`` is the path of a byte-level rank
    file that every executor can read. ``end_id`` ends each document. Per piece: the ids of
    its document before it (``start``), its ``length``, the ids as little-endian unsigned
    32-bit numbers, the document's number of ids, the sequence and the place in it. Every id
    is in exactly one piece, sequences have no gaps, and none is longer than ``capacity``.

    A null or empty text is a document of one id, the end. Null ids stay null, and each of
    several rows with one id is a document of its own. Other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("start", "length")), ("ids", pa.binary()),
                        *((n, pa.int64()) for n in ("doc_tokens", "sequence_id", "offset"))])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(ranks)
        # No task makes as many sequences as there are numbers between two tasks' first ones.
        pieces = _Pieces(TaskContext.get().partitionId() << 36, capacity)
        for table in batches:
            for first in range(0, table.num_rows, DOCUMENTS_AT_ONCE):
                part = table.slice(first, DOCUMENTS_AT_ONCE)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = tokenizer.encode(text or "", allowed_special="all")
                    rows += pieces.add(doc_id, np.array([*ids, end_id], "<u4"))
                while pieces.tokens >= 2 * GROUP_TOKENS:
                    rows += pieces.pack(GROUP_TOKENS)
                if rows:
                    yield batch(rows)
        if rows := list(pieces.pack()):
            yield batch(rows)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def document_sequences(spark, data_dir: str, ranks: str | None = None) -> DataFrame:
    """The pieces of all ``documents``, with a checksum of their ids.

    ``ranks`` is the vocabulary's rank file, by default the one in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
