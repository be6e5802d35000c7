"""Removal of long passages that repeat anywhere in a corpus, by bucket-pointer refinement.

A string of ``length`` bytes that starts at two places is removed at both. Suffixes are sorted
into buckets by their first q bytes; buckets of q bytes are refined to 2q by the pair (own bucket,
bucket of the suffix q later), and each refinement reuses the identifiers of the one before, up to
``length``. Bucket identifiers are 64-bit hashes, so a suffix is refined where its text is, and
only equality between documents needs Spark.

To compare few suffixes, each window of ``length`` bytes is represented by its half-length bucket
with the smallest identifier. Equal windows have equal representatives, so:

1. representatives whose bucket holds one suffix cannot repeat and are dropped;
2. neighbouring windows with one representative form a run, and runs equal as a whole repeat as a
   whole, which settles passages that many documents share with one row per task;
3. only the windows of the runs left (the edges of passages) are refined one by one.

Defined cases: a null text counts as empty; matches never cross documents; texts that occur more
than once are removed whole from ``length`` bytes on; rows are told apart by their text, so null or
repeated keys need no care.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import saved
from farebox.llm.exact_dedup import may_repeat, repeat_filter
from farebox.sources.tables import read_table

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def refine(buckets: np.ndarray, later: int) -> np.ndarray:
    """Buckets of longer prefixes from each suffix's bucket and that of the suffix ``later`` bytes on."""
    if len(buckets) <= later:
        return buckets[:0]
    pair = buckets[:-later] * _MIX[0] + buckets[later:]
    pair ^= pair >> np.uint64(29)
    pair *= _MIX[1]
    pair ^= pair >> np.uint64(32)
    return pair


def buckets_of(data: bytes, length: int) -> np.ndarray:
    """Bucket identifier of the first ``length`` bytes of every suffix that has as many."""
    found, reach = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while reach < length:
        step = min(reach, length - reach)
        found, reach = refine(found, step), reach + step
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each window of ``width`` values."""
    n = len(values) - width + 1
    rows = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs_of(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one representative: first window * 2^16 + windows, its bucket, the run's own bucket."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    half = buckets_of(data, length // 2)
    whole = refine(half, length - length // 2)
    # Order by identifier, then place: which suffix represents a window depends on its bytes alone.
    ranked = (half >> np.uint64(32) << np.uint64(32)) | np.arange(len(half), dtype=np.uint64)
    chosen = (_least(ranked, length - length // 2 + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    count = np.diff(np.append(first, len(chosen)))
    run = whole[first] * _MIX[0] + whole[first + count - 1] * _MIX[1] + count.astype(np.uint64)
    return first * 65536 + count, half[chosen[first]].view(np.int64), run.view(np.int64)


def _windows(runs: np.ndarray) -> np.ndarray:
    """First bytes of all windows in runs."""
    first, count = runs >> 16, runs & 65535
    ends = np.cumsum(count)
    return np.repeat(first - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)


def cut(data: bytes, starts: np.ndarray, length: int) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed stretches and what is left, for windows that start at ``starts``."""
    edge = np.zeros(len(data) + 1, np.int64)
    starts = np.unique(starts)
    edge[starts] += 1
    edge[starts + length] -= 1
    gone = np.cumsum(edge[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()


def _texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` rows with their ``body``; a bounded filter keeps other texts out of the shuffle."""
    bits, blocks = repeat_filter(wanted, "text_id", least=1)
    near = may_repeat(texts, "text_id", bits, blocks, "wanted").where("wanted").select("text_id", "body")
    return near.join(wanted, "text_id")


def _shared_buckets(rows: DataFrame, place: Column) -> DataFrame:
    """``rows`` whose ``bucket`` holds more than one ``place``; a bounded filter keeps most others out of the join's shuffle."""
    shared = saved(rows.groupBy("bucket").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("bucket"), "passages")
    bits, blocks = repeat_filter(shared, "bucket", least=1)
    near = may_repeat(rows, "bucket", bits, blocks, "wanted").where("wanted").drop("wanted")
    return near.join(shared, "bucket", "left_semi")


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """text_id and ``runs``: runs of windows (see :func:`runs_of`) that also start elsewhere.

    ``texts`` has ``text_id`` and ``body``; rows with one text_id are one text.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs_of(t.encode("utf-8", "surrogatepass"), length) for t in batch["body"]]
            yield pd.DataFrame({"text_id": batch["text_id"], "run": [f[0] for f in found], "bucket": [f[1] for f in found],
                                "whole": [f[2] for f in found]})

    arrays = saved(texts.where(F.octet_length("body") >= length).mapInPandas(
        scan, "text_id long, run array<long>, bucket array<long>, whole array<long>"), "passages")
    runs = arrays.select("text_id", F.inline(F.arrays_zip("run", "bucket", "whole")))
    alive = saved(_shared_buckets(runs, F.xxhash64("text_id", "run")), "passages")
    at = F.struct("text_id", "run")
    kinds = saved(alive.groupBy("bucket", "whole").agg(F.min(at).alias("first"), (F.min(at) != F.max(at)).alias("repeats")), "passages")
    settled = alive.join(kinds.where("repeats").select("bucket", "whole"), ["bucket", "whole"], "left_semi").select("text_id", "run")
    mixed = kinds.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    probes = saved(kinds.join(mixed, "bucket", "left_semi").select("first.text_id", "first.run")
                   .groupBy("text_id").agg(F.collect_set("run").alias("runs")), "passages")

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text_id, body, own in zip(batch["text_id"], batch["body"], batch["runs"]):
                starts = _windows(np.sort(np.asarray(own, np.int64)))
                yield pd.DataFrame({"text_id": text_id, "start": starts, "bucket": buckets_of(
                    body.encode("utf-8", "surrogatepass"), length)[starts].view(np.int64)})

    edges = saved(_texts_of(texts, probes).mapInPandas(look, "text_id long, start int, bucket long"), "passages")
    single = _shared_buckets(edges, F.xxhash64("text_id", "start")).select("text_id", (F.col("start").cast("long") * 65536 + 1).alias("run"))
    return settled.unionByName(single).groupBy("text_id").agg(F.collect_set("run").alias("runs"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Per document: key, n_bytes, n_removed, n_spans, kept_sha256 and ``kept_text`` (null where nothing was removed).

    What is left of a text may start or end inside a character; such bytes are dropped from
    ``kept_text`` only.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.xxhash64(body).alias("text_id"), body.alias("body"))
    prints = saved(docs.select(F.col(key).alias("id"), F.xxhash64(body).alias("text_id"), F.octet_length(body).cast("long").alias("n_bytes"),
                               F.sha2(body, 256).alias("sha")), "passages")
    copied = prints.groupBy("text_id").agg(F.count(F.lit(1)).alias("rows"))
    found = saved(repeated_windows(texts, length), "passages")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [cut(b.encode("utf-8", "surrogatepass"), _windows(np.asarray(r, np.int64)), length) for b, r in zip(batch["body"], batch["runs"])]
            yield pd.DataFrame({"text_id": batch["text_id"], "n_removed": [d[0] for d in done], "n_spans": [d[1] for d in done],
                                "kept_sha256": [hashlib.sha256(d[2]).hexdigest() for d in done],
                                "kept_text": [d[2].decode("utf-8", "ignore") for d in done]})

    changed = _texts_of(texts, found).mapInPandas(
        apply, "text_id long, n_removed long, n_spans long, kept_sha256 string, kept_text string").dropDuplicates(["text_id"])
    rows = prints.join(copied, "text_id").join(changed, "text_id", "left")
    whole = (F.col("rows") > 1) & (F.col("n_bytes") >= length)
    return rows.select(
        F.col("id").alias(key), "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
        F.when(whole, "").otherwise(F.col("kept_text")).alias("kept_text"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What 200-byte passages that repeat in the corpus take from every document."""
    return remove_repeats(read_table(spark, folder, "documents", ["doc_id", "text"])).drop("kept_text")
