"""Model application per partition, document embedding and exact nearest-neighbour retrieval.

Models run on Arrow batches of bounded size that move between the JVM and Python, never on
single rows. Retrieval compares vectors block by block in numpy and keeps only the best
k per query from each block, so no (query, candidate) pair ever becomes a row.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def predict_batches(df: DataFrame, model: Callable[[pd.DataFrame], pd.Series], output: str,
                    output_type: str = "double") -> DataFrame:
    """Append ``output`` = model(batch) to every row, one Arrow batch at a time."""
    schema = T.StructType(df.schema.fields + [T.StructField(output, T.DataType.fromDDL(output_type))])

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch[output] = model(batch)
            yield batch

    return df.mapInPandas(apply, schema)


def distance_times_five(batch: pd.DataFrame) -> pd.Series:
    """The stub duration model: predicted duration = trip distance x 5."""
    return batch["trip_distance"] * 5


def chunk_text(df: DataFrame, text_col: str, words_per_chunk: int) -> DataFrame:
    """Split each whole text into consecutive chunks of ``words_per_chunk`` words (the last one
    shorter); adds chunk_index and chunk_text."""
    words = F.split(F.trim(F.col(text_col)), r"\s+")
    n = F.size(words)
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(n / F.lit(words_per_chunk)).cast("int") - 1, F.lit(0)))
    chunks = F.transform(starts, lambda i: F.array_join(F.slice(words, i * words_per_chunk + 1, words_per_chunk), " "))
    return df.select("*", F.posexplode(chunks).alias("chunk_index", "chunk_text"))


def hashing_embedder(dim: int = 64) -> Callable[[pd.Series], list[np.ndarray]]:
    """A deterministic bag-of-words embedder: each lower-cased token adds +-1 to a hashed
    coordinate; vectors are L2-normalised. Stands in for any caller-supplied model."""
    def embed(texts: pd.Series) -> list[np.ndarray]:
        out = []
        for text in texts.fillna(""):
            v = np.zeros(dim, dtype=np.float32)
            for tok in text.lower().split():
                h = zlib.crc32(tok.encode("utf-8"))
                v[h % dim] += 1.0 if (h >> 16) & 1 else -1.0
            norm = float(np.linalg.norm(v))
            out.append(v / norm if norm > 0 else v)
        return out
    return embed


def embed_column(df: DataFrame, text_col: str, embedder: Callable[[pd.Series], list[np.ndarray]],
                 output: str = "embedding", rows: int = 500) -> DataFrame:
    """Embed ``text_col`` with ``embedder``, ``rows`` texts at a time; other columns pass through as Arrow data."""
    schema = T.StructType(df.schema.fields + [T.StructField(output, T.ArrayType(T.FloatType()))])
    at = df.columns.index(text_col)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                vectors = [np.asarray(v, dtype=np.float32) for v in embedder(part.column(at).to_pandas())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(vectors, pa.list_(pa.float32()))], schema.names)

    return df.mapInArrow(apply, schema)


def unit_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Vectors scaled to length 1; zero-length vectors and vectors with NULL elements are dropped."""
    v = F.col(vec_col)
    has_null = F.exists(v, lambda x: x.isNull())
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return (df.where(v.isNotNull() & ~has_null)
              .select(F.col(id_col).alias("id"), norm.alias("__norm"), v.alias("__v"))
              .where(F.col("__norm") > 0)
              .select("id", F.transform("__v", lambda x: x.cast("double") / F.col("__norm")).alias("vec")))


def closest(q: np.ndarray, q_ids: np.ndarray, c: np.ndarray, c_ids: np.ndarray, k: int, rows: int = 64) -> pd.DataFrame:
    """The ``k`` rows of ``c`` with the highest inner product for each row of ``q``, without its own id (ties: smaller id).

    ``rows`` queries at a time meet all candidates in one product. It only picks who may be among the best: its last
    digits depend on the place in the matrix, so those are scored again one by one and copies tie exactly.
    """
    found = []
    for at in range(0, len(q), rows):
        ids = q_ids[at:at + rows]
        products = q[at:at + rows] @ c.T
        products[ids[:, None] == c_ids[None, :]] = -np.inf
        least = np.partition(products, -k, axis=1)[:, -k] - 1e-9 if len(c) > k else np.full(len(ids), -np.inf)
        for i, vector in enumerate(q[at:at + rows]):
            near = np.flatnonzero((products[i] >= least[i]) & (products[i] > -np.inf))
            score = (c[near] * vector).sum(axis=1)
            best = np.lexsort((c_ids[near], -score))[:k]
            found.append((np.full(len(best), ids[i]), c_ids[near[best]], score[best]))
    columns = [np.concatenate(part) for part in zip(*found)] or [[], [], []]
    return pd.DataFrame(dict(zip(["query_id", "neighbour_id", "score"], columns)))


def block_count(n: int, cores: int, block_rows: int) -> int:
    """Blocks of about ``block_rows``, or smaller ones of 2,048 at least while their pairs are fewer than four for each core."""
    return max(1, -(-n // block_rows), min(-(-n // 2048), math.isqrt(4 * cores)))


def nearest_neighbours(vectors: DataFrame, k: int, block_rows: int = 65_536) -> DataFrame:
    """Exact top-k cosine neighbours of every vector among the others (ties: smaller id).

    Vectors are hashed into B blocks of at most about ``block_rows``. Each query block meets each
    candidate block once in a grouped pandas task that keeps the k best candidates per query; a final
    window keeps the k best of those B*k. Every vector is sent 2*B times, so blocks are as large as
    a task can hold, and only small tables are cut further to give every core some of the B*B tasks.
    """
    n = vectors.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = block_count(n, cores, block_rows)

    def dealt(own: str, other: str) -> DataFrame:
        return vectors.select("id", "vec", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
                              F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(other)).groupBy("qblk", "cblk")

    def matrix(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        x = np.stack(block["vec"].to_numpy())
        usable = np.isfinite(x).all(axis=1)
        return x[usable], block["id"].to_numpy(dtype=np.int64)[usable]

    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "neighbour_id": [], "score": []})
        return closest(*matrix(queries), *matrix(candidates), k)

    partial = dealt("qblk", "cblk").cogroup(dealt("cblk", "qblk")).applyInPandas(best, "query_id bigint, neighbour_id bigint, score double")
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("neighbour_id").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "neighbour_id", "score")
