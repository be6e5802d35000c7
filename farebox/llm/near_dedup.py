"""Near-duplicate documents by MinHash with tensored banding and exact verification.

A banding index of T tables needs T groups of hash functions. Here two small collections of m
groups are computed, and every pair (left group, right group) keys one table: m * m tables from 2m
groups, about a square root of the hashing. Documents that share a table key are candidates.

Texts with equal shingle sets form one class first. In each table bucket the members are compared
with a centre, the member with most shared keys, on their full shingle sets. That joins groups of
near copies without expanding them into all their pairs.

Buckets that still hold different components are mostly crowds of texts that quote one passage and
are otherwise unlike. Their members are dealt anew by their rarest shingles: two sets of the wanted
similarity always share one of those (prefix filtering), while a common passage is left out. In
the new buckets further centres are taken until no pair that could join two components is untested.

Defined cases: without words (or text) a document has no shingles and is linked with nothing; with
fewer than ``width`` words its whole sequence is one shingle; a null key is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import free_name, saved
from farebox.llm.components import components
from farebox.llm.exact_dedup import may_repeat, repeat_filter
from farebox.sources.tables import read_table

WIDTH = 5
GROUPS = 12
"""Groups of three hash functions in each collection. A pair of similarity 0.75 is missed with
probability of at most 2 * (1 - 0.75 ** 3) ** 12, 0.3 %; one of similarity 0.85 practically never."""
PER_GROUP = 3

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20).integers(1, 2**63, 2 * GROUPS * PER_GROUP + WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for n bytes at least."""
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for i, base in enumerate((_BASE, inverse)):
            steps = np.full(max(n, 65536), base)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text, ASCII letters in lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    word = ~_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).view(np.int8)))
    first, end = edge[::2], edge[1::2]
    if not len(first):
        return np.empty(0, np.uint64)
    up, down = _powers_to(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])])
    words = _mix((sums[end] - sums[first]) * down[first])
    n = min(len(words), WIDTH)
    joined = sum((words[i:len(words) - n + 1 + i] * _RANDOM[i] for i in range(n)), np.zeros(1, np.uint64))
    return np.unique(_mix(joined + np.uint64(n)))


def similar(a: np.ndarray, b: np.ndarray, percent: int = 75) -> bool:
    """Whether two sorted sets share at least ``percent`` hundredths of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)) or not len(a):
        return False
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _keys(found: np.ndarray) -> np.ndarray:
    """The table-key halves of a set: one per group, the left collection first."""
    least = np.min([(found[i:i + 4096] * _RANDOM[WIDTH:, None]).min(axis=1) for i in range(0, len(found), 4096)], axis=0).reshape(-1, PER_GROUP)
    return _mix((least * _RANDOM[:PER_GROUP]).sum(axis=1, dtype=np.uint64)).view(np.int64)


def prints(docs: DataFrame, key: str, text: str) -> DataFrame:
    """id, n_shingles, ``same`` (hash of the whole set) and ``halves`` (table-key halves) per row."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                sets = [shingles(t) for t in part["body"]]
                yield pd.DataFrame({"id": part["id"].to_numpy(), "n_shingles": [len(s) for s in sets],
                                    "same": [int(_mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                                    "halves": [_keys(s) if len(s) else None for s in sets]})

    # Keys travel as text, which keeps long ones exact beside nulls.
    plain = docs.select(F.col(key).cast("string").alias("id"), F.col(text).alias("body"))
    found = plain.mapInPandas(measure, "id string, n_shingles long, same long, halves array<long>")
    return found.withColumn("id", F.col("id").cast(docs.schema[key].dataType))


def buckets(classes: DataFrame) -> DataFrame:
    """table key and id for every table that at least two classes share, with the class's ``degree``.

    Half keys held by one class cannot complete a shared key and are dropped before pairing.
    """
    halves = classes.select("id", "n_shingles", F.posexplode("halves").alias("slot", "half"))
    shared = halves.groupBy("slot", "half").count().where("count > 1").drop("count")
    kept = halves.join(shared, ["slot", "half"], "left_semi").groupBy("id", "n_shingles").agg(F.collect_list(F.struct("slot", "half")).alias("h"))

    def side(left: bool) -> Column:
        return F.filter("h", lambda h: (h["slot"] < GROUPS) == left)

    keys = F.flatten(F.transform(F.col("left"), lambda a: F.transform(F.col("right"), lambda b: F.xxhash64(
        a["slot"], a["half"], b["slot"], b["half"]))))
    sides = kept.select("id", "n_shingles", side(True).alias("left"), side(False).alias("right"))
    rows = sides.select("id", "n_shingles", F.explode(keys).alias("bucket"))
    rows = saved(rows, "near-dedup")
    full = rows.join(rows.groupBy("bucket").count().where("count > 1").drop("count"), "bucket", "left_semi")
    degree = rows.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    return full.join(degree, "id")


def among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` with one of ``ids``, and a few others, found without a shuffle."""
    bits, blocks = repeat_filter(ids, "id", least=1)
    return may_repeat(texts, "id", bits, blocks, "wanted").where("wanted").select("id", "body")


def can_lead(percent: int) -> Column:
    """Whether a row can be the smaller set of a similar pair: enough of its shingles may be shared."""
    return F.col("rest") * (100 + percent) >= 2 * percent * F.col("n_shingles")


def undecided(rows: DataFrame, percent: int) -> DataFrame:
    """The rows of buckets that may hold a similar pair from different components."""
    mixed = (rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(can_lead(percent)).alias("led"))
             .where("low != high and led"))
    return saved(rows.join(mixed, "bucket", "left_semi"), "near-dedup")


def by_rare_shingles(rows: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The members of ``rows`` in new buckets, one for each of their rarest shingles.

    A partner shares at least ``percent`` hundredths of a set. So of the shingles that occur in
    several texts, ordered from rare to common, one less than that number can be left out at the
    common end. A text with fewer of them has no partner and gets no bucket. ``rest`` counts the
    shingles from the bucket's own one to the common end: a pair that meets here first shares no more.
    """
    members = saved(rows.select("id", "n_shingles", "degree", "component").distinct(), "near-dedup")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "found": [shingles(t).view(np.int64) for t in batch["body"]]})

    kind = texts.schema["id"].dataType.simpleString()
    found = saved(among(texts, members.select("id")).mapInPandas(sets, f"id {kind}, found array<long>"), "near-dedup")
    each = found.select("id", F.explode("found").alias("bucket"))
    shared = each.groupBy("bucket").count().where("count > 1")
    ordered = each.join(shared, "bucket").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "bucket"))).alias("shared"))
    spare = F.size("shared") - F.ceil(F.col("n_shingles") * percent / 100).cast("int") + 1
    rare = F.slice("shared", F.lit(1), F.greatest(spare, F.lit(0)))["bucket"]
    dealt = ordered.join(members, "id").select(F.size("shared").alias("all"), F.posexplode(rare).alias("at", "bucket"), *members.columns)
    return dealt.withColumn("rest", (F.col("all") - F.col("at")).cast("long")).drop("all", "at")


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar on their full shingle sets."""
    ends = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b"))).distinct()
    near = among(texts, ends)
    joined = (pairs.join(near.select(F.col("id").alias("b"), F.col("body").alias("body_b")), "b")
              .join(near.select(F.col("id").alias("a"), F.col("body").alias("body_a")), "a").select("a", "b", "body_a", "body_b"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, known = None, None
        for batch in batches:
            hits = []
            for a, left, right in zip(batch["a"], batch["body_a"], batch["body_b"]):
                if a != last:
                    last, known = a, shingles(left)
                hits.append(similar(known, shingles(right), percent))
            yield batch.loc[hits, ["a", "b"]]

    kind = pairs.schema["a"].dataType.simpleString()
    return joined.mapInPandas(compare, f"a {kind}, b {kind}")


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """key, n_shingles, component_id (smallest key reachable) and kept for every row."""
    found = saved(prints(docs, key, text), "near-dedup")
    linked = found.where("n_shingles > 0 and id is not null")
    one = linked.groupBy("same", "n_shingles").agg(F.min("id").alias("class_id"))
    classes = linked.join(one, ["same", "n_shingles"]).where("id = class_id").dropDuplicates(["id"])
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
    first = buckets(classes).withColumns({"component": F.col("id"), "rest": F.col("n_shingles")})
    state = undecided(saved(first, "near-dedup"), percent)
    links, groups, tested, centres, dealt_anew = None, None, None, 1, False
    while not state.isEmpty():
        if centres > 1 and not dealt_anew:
            state, dealt_anew = undecided(saved(by_rare_shingles(state, texts, percent), "near-dedup"), percent), True
        # The best centres of each bucket meet its members of other components, each pair once.
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("degree"), "id"))
        best = saved(state.where(can_lead(percent)).withColumn("rank", rank).where(F.col("rank") <= centres).select(
            "bucket", F.col("id").alias("centre"), F.col("component").alias("its"), F.col("n_shingles").alias("size"),
            F.col("rest").alias("its_rest")), "near-dedup")
        common = F.least("size", "n_shingles", "rest", "its_rest")
        alike = common * (100 + percent) >= percent * (F.col("size") + F.col("n_shingles"))
        pairs = (state.join(best, "bucket").where(alike & (F.col("component") != F.col("its")))
                 .groupBy(F.least("centre", "id").alias("low"), F.greatest("centre", "id").alias("high")).agg(F.min("centre").alias("a")))
        if tested is not None:
            pairs = pairs.join(tested, ["low", "high"], "left_anti")
        pairs = saved(pairs.withColumn("b", F.when(F.col("a") == F.col("low"), F.col("high")).otherwise(F.col("low"))), "near-dedup")
        tested = pairs.select("low", "high") if tested is None else tested.union(pairs.select("low", "high"))
        new = saved(verified(pairs.select("a", "b"), texts, percent), "near-dedup")
        left = state.join(best.select("bucket", F.col("centre").alias("id")), ["bucket", "id"], "left_anti")
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            groups = components(links)
            left = left.drop("component").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        state = undecided(saved(left.select("bucket", "id", "n_shingles", "degree", "rest", "component"), "near-dedup"), percent)
        centres *= 16
    if groups is None:
        groups = classes.select("id", F.col("id").alias("component")).limit(0)
    members = one.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "same", "n_shingles", F.coalesce("component", "class_id").alias("component"))
    rows = found.join(members, ["same", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates; rows repeated under one key leave one row."""
    other = free_name(docs, "dropped_key")
    groups = near_groups(docs, key, text, percent)
    dropped = groups.where("not kept").select(F.col(key).alias(other))
    return docs.join(dropped, F.col(key) == F.col(other), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_groups(read_table(spark, folder, "documents", ["doc_id", "text"]))
