"""Exact top-k search by inner product over an impact-ordered index.

Vectors are cut into blocks. In a block, every component is a posting whose impact is its
magnitude, quantised to a power of two. Posting segments are scored from the highest impact down,
for a whole block of queries at once. What is left unseen of any pair is bounded by the next
impact times the query's absolute sum. A query stops only when that bound proves that few vectors
can still be among its best k; those are then scored exactly.

Defined cases: vectors that are null or hold a null, NaN or infinite component take no part, as
queries or as candidates; ties go to the smaller id; fewer candidates than k give fewer rows; rows
repeated under one id are candidates each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import saved
from farebox.sources.tables import read_table


def _segments(x: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(bound on all lower impacts, postings of this impact) from the highest impact down."""
    magnitude = np.abs(x)
    top = int(magnitude.max(initial=0)).bit_length()
    edges = [1 << b for b in range(top, max(top - 4, 0), -1)] + [1]
    found = []
    for high, low in zip(edges, edges[1:] + [0]):
        if high > low:
            low = 0 if high == edges[-1] else low
            found.append((max(low - 1, 0), np.where((magnitude >= low) & (magnitude < high), x, 0.0)))
    return found


def search_block(q: np.ndarray, q_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int, few: float = 0.02) -> pd.DataFrame:
    """The best ``k`` rows of ``x`` for each row of ``q`` (integers held as doubles), without a query itself."""
    order = np.argsort(ids, kind="stable")
    x, ids = x[order], ids[order]
    out = []
    weight = np.abs(q).sum(axis=1)
    open_, seen = np.arange(len(q)), np.zeros((len(q), len(x)))
    own = q_ids[:, None] == ids[None, :]
    for below, postings in _segments(x):
        seen += q[open_] @ postings.T
        slack = below * weight[open_]
        guess = np.where(own[open_], -np.inf, seen)
        kth = np.partition(guess, -k, axis=1)[:, -k] if len(x) > k else np.full(len(open_), -np.inf)
        possible = guess + slack[:, None] >= (kth - slack)[:, None]
        done = (possible.sum(axis=1) <= max(k, few * len(x))) | (below == 0)
        for i in np.flatnonzero(done):
            rows = np.flatnonzero(possible[i] & ~own[open_[i]])
            exact = x[rows] @ q[open_[i]]
            best = np.lexsort((ids[rows], -exact))[:k]
            out.append(pd.DataFrame({"query_id": q_ids[open_[i]], "vec_id": ids[rows[best]], "score": exact[best].astype("int64")}))
        open_, seen = open_[~done], seen[~done]
        if not len(open_):
            break
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, block_rows: int = 8192, query_rows: int = 1024) -> DataFrame:
    """For each query its ``k`` best vectors: query_id, rank (from 1), vec_id, score.

    Both frames hold ``vec_id`` and ``x`` (array of integers as doubles). Every block of queries
    meets every block of vectors in one bounded task; only k rows per query leave it.
    """
    n_blocks, q_blocks = -(-max(vectors.count(), 1) // block_rows), -(-max(queries.count(), 1) // query_rows)

    def dealt(df: DataFrame, own: int, others: int, name: str, other: str) -> DataFrame:
        return df.select("vec_id", "x", F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(name),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return search_block(np.stack(left["x"].to_numpy()), left["vec_id"].to_numpy(), np.stack(right["x"].to_numpy()),
                            right["vec_id"].to_numpy(), k)

    pairs = (dealt(queries, q_blocks, n_blocks, "qb", "vb").groupBy("qb", "vb")
             .cogroup(dealt(vectors, n_blocks, q_blocks, "vb", "qb").groupBy("qb", "vb"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, column: str = "embedding", steps: int = 256) -> DataFrame:
    """``vec_id`` and ``x``: floor(``steps`` * component) of each usable vector."""
    usable = F.col(column).isNotNull() & F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(column, lambda c: F.floor(c.cast("double") * steps).cast("double")).alias("x"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all other vectors, of every vector whose id 50 divides."""
    vectors = saved(quantised(read_table(spark, folder, "embeddings", ["vec_id", "embedding"])), "top-k")
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)
