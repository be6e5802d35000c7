"""Grouped summaries. Every aggregate here is decomposable, so Spark combines map-side before
the shuffle and a hot key costs one partial row per task, not all of its rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def measure_summary(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per measure: non-NULL count, min, max, sum and mean, from a single aggregate."""
    aggs = []
    for i, m in enumerate(measures):
        c = F.col(m).cast("double")
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"),
                 F.sum(c).alias(f"s{i}"), F.avg(c).alias(f"a{i}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{m}', n{i}, lo{i}, hi{i}, s{i}, a{i}" for i, m in enumerate(measures))
    return wide.selectExpr(f"stack({len(measures)}, {stack}) as (measure, n, min, max, sum, mean)")


def histogram(df: DataFrame, c: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Equal-width bins over [lo, hi]; a value equal to ``hi`` falls in the last bin; values
    outside or NULL are not counted. One row per non-empty bin."""
    width = (hi - lo) / bins
    v = F.col(c).cast("double")
    b = F.when(v == F.lit(hi), F.lit(bins)).otherwise(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1)
    counted = (df.where((v >= F.lit(lo)) & (v <= F.lit(hi)))
                 .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("trips")))
    return counted.select(
        F.col("bin").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("upper"),
        "trips",
    )


def pivot_counts(df: DataFrame, keys: Sequence[Column], c: str, values: Sequence, prefix: str,
                 null_name: str | None = None) -> DataFrame:
    """Rows to columns: one count column per listed value (and optionally one for NULL). The
    values are given, so Spark needs no extra job to discover them."""
    aggs = [F.count_if(F.col(c) == F.lit(v)).alias(f"{prefix}{v}") for v in values]
    if null_name:
        aggs.append(F.count_if(F.col(c).isNull()).alias(null_name))
    return df.groupBy(*keys).agg(*aggs)


def unpivot_columns(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Columns to rows: one row per id tuple and listed column."""
    return df.unpivot(list(ids), list(cols), name_col, value_col)


def date_series(spark: SparkSession, start: str, end: str, name: str = "day") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive, generated on the executors."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 day"))).alias(name))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows under a total order (a distributed take-ordered, no global sort)."""
    return df.orderBy(*order_by).limit(k)


def numbered(df: DataFrame, order_by: Sequence[Column], name: str = "position",
             partition_by: Sequence[str] = ()) -> DataFrame:
    """Number rows of an already-small result (a top-k) in the given order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)))


def band_counts(df: DataFrame, bands: Mapping[str, Column], name_col: str = "band", count_col: str = "trips") -> DataFrame:
    """Count rows per named band in one aggregate; empty bands report 0."""
    wide = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(f"b{i}") for i, rule in enumerate(bands.values())])
    stack = ", ".join(f"'{name}', b{i}" for i, name in enumerate(bands))
    return wide.selectExpr(f"stack({len(bands)}, {stack}) as ({name_col}, {count_col})")
