"""Compression of vectors to short codes, one byte per part of the vector.

Each vector is cut into equal parts, and every part position has a codebook of typical
parts. A code names the nearest entry for each part. Codebooks are learnt in a few rounds of
assigning all parts and averaging those of each entry.

Most parts keep their entry from one round to the next. To know so without comparing them
with all entries, each part carries its ``b`` next-nearest entries with lower bounds on their
distances, in order, and one more bound for all others (Drake and Hamerly). When entries
move, the bounds shrink by how far they moved. Only entries whose bound no longer exceeds the
distance to the part's own entry are compared, in whole numbers, so that results are exact.
``b`` follows how many were needed. Parts and bounds are written as Parquet between rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.session import run_folder

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
LARGEST = 1 << 20
FARTHEST = 1 << 62
LABEL_PIECES = 32
COLUMNS = ("vec_id", "label", "vector", "code", "near", "low", "error")
_ROWS = 1024


def squared_distances(parts: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Exact squared distance of each part to every entry of its position's codebook."""
    total = np.zeros((*parts.shape[:2], books.shape[1]), np.int64)
    for k in range(parts.shape[2]):
        total += (parts[:, :, None, k] - books[None, :, :, k]) ** 2
    return total


def _distance(squared: np.ndarray) -> np.ndarray:
    """Distances rounded down to whole numbers, which are safe lower bounds and take little room."""
    return np.floor(np.sqrt(squared) - 1e-6).astype(np.int64)


class Bounds:
    """For some parts: the assigned entry, the ``b`` next ones and bounds on distances.

    ``low[:, k]`` is at most the distance to entry ``near[:, k]``; ``low[:, b]``, the last one,
    is at most the distance to any entry not named. Bounds rise along a row.
    """

    def __init__(self, code: np.ndarray, near: np.ndarray, low: np.ndarray):
        self.code, self.near, self.low = code, near, low

    @classmethod
    def of_all(cls, distances: np.ndarray, b: int) -> Bounds:
        """Assign parts by their distances to all entries; ties go to the lower index."""
        code = distances.argmin(1)
        others = distances.copy()
        others[np.arange(len(distances)), code] = FARTHEST
        near = np.argsort(others, axis=1, kind="stable")[:, : b + 1]
        return cls(code, near[:, :b], _distance(np.take_along_axis(others, near, 1)))

    def update(self, parts: np.ndarray, position: np.ndarray, books: np.ndarray, moved: np.ndarray) -> int:
        """Assign the parts anew after entries ``moved``; returns the most entries needed."""
        b = self.near.shape[1]
        self.low[:, :b] -= moved[position[:, None], self.near]
        self.low[:, b] -= moved.max(1)[position]
        self.low = np.minimum.accumulate(self.low[:, ::-1], 1)[:, ::-1]
        own = ((parts - books[position, self.code]) ** 2).sum(1)
        needed = (self.low <= np.sqrt(own)[:, None] + 1e-6).sum(1)
        unsure = np.flatnonzero(needed > b)
        if len(unsure):
            found = Bounds.of_all(((parts[unsure, None] - books[position[unsure]]) ** 2).sum(2), b)
            self.code[unsure], self.near[unsure], self.low[unsure] = found.code, found.near, found.low
        unsure = np.flatnonzero((needed > 0) & (needed <= b))
        deepest = int(needed[unsure].max(initial=0))
        if deepest:
            # The own entry and the first ones in order. A row that needs fewer has no nearer one there.
            named = np.column_stack([self.code[unsure], self.near[unsure, :deepest]])
            exact = ((parts[unsure, None] - books[position[unsure, None], named]) ** 2).sum(2)
            best = np.take_along_axis(named, np.lexsort((named, exact), axis=1)[:, :1], 1)
            self.code[unsure] = best[:, 0]
            left = named != best
            near = np.column_stack([named[left].reshape(-1, deepest), self.near[unsure, deepest:]])
            low = np.column_stack([_distance(exact[left]).reshape(-1, deepest), self.low[unsure, deepest:b]])
            order = np.argsort(low, axis=1, kind="stable")
            self.near[unsure] = np.take_along_axis(near, order, 1)
            low = np.column_stack([np.take_along_axis(low, order, 1), self.low[unsure, b]])
            self.low[unsure] = np.minimum.accumulate(low[:, ::-1], 1)[:, ::-1]
        return deepest

    def keep(self, b: int) -> None:
        """Forget all but ``b`` next-nearest entries; the first bound left covers the others."""
        self.near, self.low = self.near[:, :b], self.low[:, : b + 1]


def _lists(values: np.ndarray, rows: int) -> pa.Array:
    """An array of numbers as one list per row."""
    width = values.size // rows
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(values.reshape(-1), pa.int32()))


def _numbers(column: pa.Array, *shape: int) -> np.ndarray:
    """Equally long lists as one array of whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(shape)


def _state(vec_id: pa.Array, label: pa.Array, parts: np.ndarray, bounds: Bounds, books: np.ndarray) -> pa.RecordBatch:
    """Rows with codes, errors and bounds, as they are kept between rounds."""
    rows = len(vec_id)
    position = np.tile(np.arange(len(books)), rows)
    error = ((parts - books[position, bounds.code]) ** 2).sum(1).reshape(rows, -1).sum(1)
    lists = [_lists(values, rows) for values in (parts, bounds.code, bounds.near, bounds.low)]
    return pa.RecordBatch.from_arrays([vec_id, label, *lists, pa.array(error)], [*COLUMNS])


def _first_round(books: np.ndarray, b: int):
    positions, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                parts = np.floor(SCALE * values).astype(np.int64).reshape(-1, positions, width)
                bounds = Bounds.of_all(squared_distances(parts, books).reshape(-1, books.shape[1]), b)
                yield _state(part.column("vec_id"), part.column("label"), parts.reshape(-1, width), bounds, books)

    return assign


def _next_round(books: np.ndarray, moved: np.ndarray, least: int):
    positions, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("near")).to_numpy()
            # Rows of one size have bounds for equally many entries.
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                for first in range(0, same.num_rows, _ROWS):
                    part, b = same.slice(first, _ROWS), int(size) // positions
                    n = part.num_rows * positions
                    parts = _numbers(part.column("vector"), n, width)
                    bounds = Bounds(*(_numbers(part.column(c), *shape) for c, shape in (("code", (n,)), ("near", (n, b)), ("low", (n, b + 1)))))
                    deepest = bounds.update(parts, np.tile(np.arange(positions), part.num_rows), books, moved)
                    bounds.keep(min(b, max(least, deepest)))
                    yield _state(part.column("vec_id"), part.column("label"), parts, bounds, books)

    return assign


def _sums(positions: int, entries: int, width: int):
    """Per batch and codebook component: the parts of its entry, and their sum there."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = (_numbers(batch.column("code"), -1, positions) + np.arange(positions) * entries).reshape(-1)
            total = np.zeros((positions * entries, width), np.int64)
            np.add.at(total, cell, _numbers(batch.column("vector"), -1, width))
            count = np.bincount(cell, minlength=len(total))
            used = np.flatnonzero(count)
            at = (used[:, None] * width + np.arange(width)).reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[used].reshape(-1)), pa.array(np.repeat(count[used], width))],
                                             ["at", "total", "count"])

    return add


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (``vec_id, label, code, error``), and the codebooks.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Components are scaled by 256 and
    rounded down. The codebooks start as the parts of the vectors with the smallest ids and
    are indexed by part, entry and component; with fewer vectors than ``entries``, they have
    fewer entries. ``code`` holds one byte per part, ``error`` is the squared distance between
    a vector and what its code stands for.

    Rows are dropped if their vector is null or empty, holds a null, a non-finite number or one
    of ``LARGEST`` or more in size, or differs in length from the vector with the smallest id.
    Null ids come first in the order of ids. Repeated rows count each time.
    """
    if entries > 256:
        raise ValueError("a code byte tells 256 entries apart at most")
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    rows = vectors.filter(whole & (F.size("embedding") > 0)).select("vec_id", "label", F.col("embedding").alias("vector"))
    seeds = np.array([r.vector for r in _of_first_length(rows, entries)], np.float64)
    if not len(seeds):
        return rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    if seeds.shape[1] % parts:
        raise ValueError(f"vectors of {seeds.shape[1]} components can't be cut into {parts} equal parts")
    width = seeds.shape[1] // parts
    books = np.floor(SCALE * seeds).astype(np.int64).reshape(len(seeds), parts, width).transpose(1, 0, 2)
    b, least = min(len(seeds) - 1, max(entries // 8, 1)), entries // 16
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    lists = ", ".join(f"{c} array<int>" for c in COLUMNS[2:-1])
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, {lists}, error long"
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "vector_codes")
    state = rows.filter(F.size("vector") == seeds.shape[1]).mapInArrow(_first_round(books, b), schema)
    for number in range(rounds):
        state.drop("error").write.parquet(f"{folder}/round-{number}")
        state = spark.read.parquet(f"{folder}/round-{number}")
        # One row per codebook component reaches the driver, whatever the number of vectors.
        sums = state.select("vector", "code").mapInArrow(_sums(parts, len(seeds), width), "at long, total long, count long")
        new = books.copy().reshape(-1)
        for at, total, count in sums.groupBy("at").agg(F.sum("total"), F.sum("count")).collect():
            new[at] = total // count
        new = new.reshape(books.shape)
        moved = np.ceil(np.sqrt(((new - books) ** 2).sum(2)) + 1e-6).astype(np.int64)
        books, state = new, state.mapInArrow(_next_round(new, moved, least), schema)
    code = F.unhex(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    state.select("vec_id", "label", code.alias("code"), "error").write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes"), books


def _of_first_length(rows: DataFrame, count: int) -> list:
    """The ``count`` rows with the smallest ids among those as long as the very first."""
    order = F.col("vec_id"), F.col("vector")
    first = rows.orderBy(*order).limit(1).collect()
    return rows.filter(F.size("vector") == len(first[0].vector)).orderBy(*order).limit(count).collect() if first else []


def embedding_codes(spark, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings``, their errors, the error of each label's vectors together,
    and a digest of the codebooks."""
    codes, books = vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    # A label may have a large share of all rows, so each one's rows are joined in pieces.
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    sums = sums.select(F.col("label").alias("_label"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(LABEL_PIECES - 1))).alias("_piece"))
    piece = F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_PIECES)).cast("int")
    joined = codes.withColumn("piece", piece).join(sums, F.col("label").eqNullSafe(F.col("_label")) & (F.col("piece") == F.col("_piece")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
