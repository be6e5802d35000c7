"""Window operators. Every window is partitioned by a key so it runs as parallel tasks;
order keys always end with tie-breakers so results do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import wallclock_micros


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order_by`` (SQL's QUALIFY row_number() = 1).

    One shuffle on the key; Spark plans a per-partition group limit before it, so repeated
    rows are thinned out before they cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def rank_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], tie_breakers: Sequence[Column],
              top: int | None = None) -> DataFrame:
    """row_num (ties broken), rank and dense_rank within each key group; optional top-n by rank."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    w_rn = Window.partitionBy(*keys).orderBy(*order_by, *tie_breakers)
    out = (df.withColumn("row_num", F.row_number().over(w_rn))
             .withColumn("rank", F.rank().over(w))
             .withColumn("dense_rank", F.dense_rank().over(w)))
    return out.where(F.col("rank") <= top) if top is not None else out


def neighbours(df: DataFrame, c: str, keys: Sequence[str], order_by: Sequence[Column],
               prev_name: str = "prev", next_name: str = "next") -> DataFrame:
    """Value of ``c`` on the preceding and following row within each key group."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(prev_name, F.lag(c).over(w)).withColumn(next_name, F.lead(c).over(w))


def running_total(df: DataFrame, c: str, keys: Sequence[str], order_by: Sequence[Column],
                  name: str = "running_total") -> DataFrame:
    """Cumulative sum of ``c`` within each key group, rows up to and including the current one."""
    w = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(c).over(w))


def running_max_before(df: DataFrame, c: str, keys: Sequence[str], order_by: Sequence[Column],
                       name: str) -> DataFrame:
    """Largest ``c`` over all earlier rows of the group (NULL for the first row)."""
    w = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.max(c).over(w))


def sessionize(df: DataFrame, ts: str, keys: Sequence[str], gap_seconds: float,
               tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """Add ``session_start`` per row: a new session starts when the gap to the previous
    event of the same key exceeds ``gap_seconds`` (events exactly one gap apart share one)."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts), *tie_breakers)
    prev = F.lag(ts).over(w)
    gap = F.unix_micros(F.col(ts).cast("timestamp")) - F.unix_micros(prev.cast("timestamp"))
    starts = df.withColumn("__new", F.when(prev.isNull() | (gap > F.lit(int(gap_seconds * 1_000_000))), 1).otherwise(0))
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("__session", F.sum("__new").over(w_run)).drop("__new")


def streaks(df: DataFrame, ts: str, keys: Sequence[str], gap_seconds: int, slice_seconds: int = 86_400) -> DataFrame:
    """Per key, runs of events at most ``gap_seconds`` apart: session_start, session_end and events.

    Runs are found within time slices, so a busy key spreads over as many tasks as it has slices. Only runs that
    come within one gap of a slice's edge can go on beyond it: at most two per key and slice, which one window per
    key then joins. Events without a time take no part. ``slice_seconds`` must exceed the gap.
    """
    if slice_seconds <= gap_seconds:
        raise ValueError("a slice must be longer than the gap")
    gap, length = gap_seconds * 1_000_000, slice_seconds * 1_000_000
    timed = df.where(F.col(ts).isNotNull()).select(*keys, ts, wallclock_micros(ts).alias("__at"))
    timed = timed.withColumn("__slice", F.floor(F.col("__at") / F.lit(length)))
    in_slice = Window.partitionBy(*keys, "__slice").orderBy("__at")
    breaks = F.coalesce(F.col("__at") - F.lag("__at").over(in_slice) > gap, F.lit(False)).cast("int")
    measures = [F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                F.sum("events").alias("events"), F.min("__first").alias("__first"), F.max("__last").alias("__last")]
    rows = timed.withColumn("__break", breaks).withColumn("__run", F.sum("__break").over(in_slice)).select(
        *keys, "__slice", "__run", F.col(ts).alias("session_start"), F.col(ts).alias("session_end"), F.lit(1).alias("events"),
        F.col("__at").alias("__first"), F.col("__at").alias("__last"))
    runs = rows.groupBy(*keys, "__slice", "__run").agg(*measures)
    at_edge = (F.col("__first") - F.col("__slice") * length <= gap) | ((F.col("__slice") + 1) * length - F.col("__last") <= gap)
    by_key = Window.partitionBy(*keys).orderBy("__first")
    apart = F.coalesce(F.col("__first") - F.lag("__last").over(by_key) > gap, F.lit(False)).cast("int")
    joined = (runs.where(at_edge).withColumn("__apart", apart).withColumn("__streak", F.sum("__apart").over(by_key))
              .groupBy(*keys, "__streak").agg(*measures))
    columns = [*keys, "session_start", "session_end", "events"]
    return runs.where(~at_edge).select(*columns).unionByName(joined.select(*columns))


def group_percentiles(df: DataFrame, c: str, keys: Sequence[str], probs: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Exact interpolated percentiles per group (continuous, like percentile_cont)."""
    aggs = [F.percentile(F.col(c), F.lit(p)).alias(n) for p, n in zip(probs, names)]
    return df.where(F.col(c).isNotNull()).groupBy(*keys).agg(F.count(c).alias("n"), *aggs)
