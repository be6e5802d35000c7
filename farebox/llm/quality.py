"""Quality scores from a regularised quadratic discriminant over document statistics.

Every document becomes a short vector of transformed statistics. Each class gets a mean and a
covariance shrunk towards the pooled one and its diagonal; the score comes from the difference of
the two Gaussian log densities, that is of Mahalanobis distances taken with cached Cholesky
factors. Class sums are added up over all labelled rows in Spark; only they reach the driver.

Defined cases: a null text counts as empty, and empty texts are scored like any other; a row
without a label is never learnt from; without rows of both classes every score is the share of
label 1 (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import saved
from farebox.sources.tables import read_table

STATISTICS = ("words", "word_length", "upper", "digits", "bars", "bangs", "symbols", "distinct", "repeats", "top_share",
              "lines", "stops", "short_words")

_CLASS = np.zeros((256, 7))
for _i, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"!", b"#$%&*<>{}=~^\\", b"\n", b".,;:?")):
    _CLASS[list(_chars), _i] = 1


def _statistics(text: str) -> np.ndarray:
    """Transformed statistics of one text: logarithms of counts and of ratios per word."""
    words = text.split()
    n = len(words)
    upper, digits, bars, bangs, symbols, lines, stops = np.bincount(
        np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256) @ _CLASS
    seen: dict[str, int] = {}
    for w in words:
        seen[w] = seen.get(w, 0) + 1
    repeats = sum(map(str.__eq__, words, words[1:]))
    short = sum(c for w, c in seen.items() if len(w) <= 3)
    per_word = np.array([upper, digits, bars, bangs, symbols, repeats, lines, stops]) / max(n, 1)
    upper, digits, bars, bangs, symbols, repeats, lines, stops = np.log(per_word + 0.01)
    return np.array([np.log1p(n), np.log1p(len(text) / max(n, 1)), upper, digits, bars, bangs, symbols,
                     np.log((len(seen) + 1) / (n + 1)), repeats, np.log((max(seen.values(), default=0) + 1) / (n + 1)),
                     lines, stops, short / max(n, 1)])


def statistics(docs: DataFrame, text: str, key: Column) -> DataFrame:
    """``key`` of each document as column ``key``, and the array ``x`` of its statistics."""
    plain = docs.select(key.alias("key"), F.col(text).alias("body"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([_statistics(t.as_py() or "") for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), x], ["key", "x"])

    return plain.mapInArrow(measure, f"key {plain.schema['key'].dataType.simpleString()}, x array<double>")


@dataclass
class Discriminant:
    """Two Gaussians with whitening matrices (inverse Cholesky factors) and the class shares."""

    means: np.ndarray
    whiten: np.ndarray
    offset: np.ndarray
    temper: float = 1.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        away = np.einsum("cij,ncj->nci", self.whiten, x[:, None, :] - self.means[None])
        density = self.offset - 0.5 * (away ** 2).sum(axis=2)
        return (density[:, 1] - density[:, 0]) * self.temper


def fit(rows: DataFrame, shrink: float = 0.1, diagonal: float = 0.05) -> Discriminant | float:
    """Fit on columns ``x`` and ``label`` (0 or 1) of all rows; the share of label 1 if a class is missing.

    ``shrink`` moves each class covariance towards the pooled one, ``diagonal`` towards its diagonal.
    """
    d = len(STATISTICS)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x, y = np.array(batch["x"].tolist()).reshape(-1, d), batch["label"].to_numpy()
            for c in (0, 1):
                own = x[y == c]
                total[c] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pd.DataFrame([(c, i, v) for c in (0, 1) for i, v in enumerate(total[c])], columns=["label", "i", "v"])

    sums = np.zeros((2, 1 + d + d * d))
    for r in rows.select("x", "label").mapInPandas(partial, "label int, i int, v double").groupBy("label", "i").agg(F.sum("v")).collect():
        sums[r[0], r[1]] = r[2]
    counts = sums[:, 0]
    if counts.min() < 2:
        return float(counts[1] / counts.sum()) if counts.sum() else 0.5
    means = sums[:, 1:d + 1] / counts[:, None]
    covs = sums[:, d + 1:].reshape(2, d, d) / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(counts / counts.sum(), covs, axes=1)
    covs = (1 - shrink) * covs + shrink * pooled
    covs = (1 - diagonal) * covs + diagonal * np.einsum("cii->ci", covs)[:, :, None] * np.eye(d) + 1e-4 * np.eye(d)
    factors = np.linalg.cholesky(covs)
    log_det = 2 * np.log(np.einsum("cii->ci", factors)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(factors), np.log(counts / counts.sum()) - 0.5 * log_det)


def chance(x: np.ndarray, model: Discriminant | float) -> np.ndarray:
    """The probability of label 1 for each row of statistics."""
    if isinstance(model, float):
        return np.full(len(x), model)
    return 1 / (1 + np.exp(-np.clip(model.log_odds(x), -30, 30)))


def score(rows: DataFrame, model: Discriminant | float) -> DataFrame:
    """``key`` and ``score``, the probability of label 1, from the columns of ``statistics``."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance(x, model))], ["key", "score"])

    return rows.select("key", "x").mapInArrow(apply, f"key {rows.schema['key'].dataType.simpleString()}, score double")


def labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics with their labels: rows of known quality that are open to learning.

    A key counts as held out when crc32 of its text leaves 2 modulo 4.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("label_id"), F.col("quality").cast("int").alias("label"))
    return rows.where(~is_held_out(F.col("key"))).join(known, F.col("key") == F.col("label_id")).select("x", "label")


def is_held_out(key: Column) -> Column:
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, keep_from: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``keep_from`` on) for every document."""
    rows = saved(statistics(docs, "text", F.col("doc_id")), "quality")
    return score(rows, fit(labelled(rows, labels))).select(
        F.col("key").alias("doc_id"), is_held_out(F.col("key")).alias("held_out"), "score",
        (F.col("score") >= keep_from).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score at least ``keep_from``, with all their columns."""
    model = fit(labelled(saved(statistics(docs, "text", F.col("doc_id")), "quality"), labels))
    at = docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                x = np.array([_statistics(t.as_py() or "") for t in part.column(at)])
                yield part.filter(pa.array(chance(x, model) >= keep_from))

    return docs.mapInArrow(good, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the quality labels."""
    return score_documents(read_table(spark, folder, "documents", ["doc_id", "text"]),
                           read_table(spark, folder, "labels", ["doc_id", "quality"]))
