"""Exact top-k search by inner product with vector approximations.

Vectors and queries are dealt into blocks; each pair of a vector block and a query block is
one task's work. There, every component is first reduced to one of 16 cells, and the cells
bound each inner product from above. Exact vectors are then read in the order of these
bounds until no unread vector can reach the k best. The best of all blocks are merged per
query. Each query meets every vector once, so work grows with their product; what is
written stays ``k`` rows per query and block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
CELLS = 16
_STRIPE = 512


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table.column("vector").combine_chunks().flatten().to_numpy()
    return table.column("id").to_numpy(), values.reshape(table.num_rows, -1)


def block_top_k(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query, id, score) of each query's ``k`` best vectors other than itself.

    All components are whole numbers held as doubles; ties go to the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    low = vectors.min(0)
    width = np.maximum((vectors.max(0) - low) / CELLS, 1e-9)
    cells = np.clip(np.floor((vectors - low) / width), 0, CELLS - 1).astype(np.float32)
    centre = low + width / 2
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for first in range(0, len(queries), _STRIPE):
        q, own = queries[first : first + _STRIPE], query_ids[first : first + _STRIPE]
        # Inner product with the cell's centre, and how far the true one may lie above it.
        middle = (q * width).astype(np.float32) @ cells.T + (q @ centre)[:, None]
        reach = (np.abs(q) @ width / 2) * (1 + 1e-3) + 1e-3 * np.abs(middle).max(1, initial=0) + 1
        bound = middle + reach[:, None]
        bound[own[:, None] == ids[None, :]] = -np.inf
        todo, take = np.arange(len(q)), min(len(ids), 8 * k)
        while len(todo):
            if take < len(ids):
                near = np.argpartition(-bound[todo], take - 1, axis=1)[:, :take]
                rest = np.partition(-bound[todo], take, axis=1)[:, take] * -1
            else:
                near, rest = np.broadcast_to(np.arange(len(ids)), (len(todo), len(ids))), np.full(len(todo), -np.inf)
            near = np.sort(near, axis=1)
            later = []
            for row, picked, beyond in zip(todo, near, rest):
                picked = picked[bound[row, picked] > -np.inf]
                score = vectors[picked] @ q[row]
                best = np.argsort(-score, kind="stable")[:k]
                if beyond > -np.inf and (len(best) < k or score[best[-1]] <= beyond):
                    later.append(row)
                else:
                    out.append((np.full(len(best), own[row]), ids[picked[best]], score[best]))
            todo, take = np.array(later, int), min(len(ids), 4 * take)
    return [np.concatenate(part) if out else np.zeros(0) for part in (zip(*out) if out else ((), (), ()))]


def top_k(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best vectors of each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on its rows that
    picks the queries, which search all rows but their own. Components are scaled and
    rounded down, so that scores are exact whole numbers; equal scores go to the smaller
    id. Vectors that are null, or hold null or non-finite components, take no part, nor do
    rows with a null id. Vectors of unlike length are never compared. A repeated row counts
    once. With fewer than ``k`` other vectors, all are returned.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"), F.size("embedding").alias("length"), queries.alias("asks"))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q")).first()
    left, right = size.n // BLOCK_VECTORS + 1, size.q // BLOCK_QUERIES + 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        ).select("length", "vb", "qb", "id", "vector")

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        columns = [np.zeros(0)] * 3
        if found.num_rows and asked.num_rows and found.column("length")[0].as_py():
            (ids, x), (query_ids, q) = _matrix(found), _matrix(asked)
            (ids, a), (query_ids, b) = np.unique(ids, return_index=True), np.unique(query_ids, return_index=True)
            columns = block_top_k(ids, x[a], query_ids, q[b], k)
        return pa.table({n: c.astype(np.int64) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    keys = ["length", "vb", "qb"]
    best = dealt(rows, "vb", left, "qb", right).groupBy(*keys).cogroup(
        dealt(rows.filter("asks"), "qb", right, "vb", left).groupBy(*keys)
    ).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
