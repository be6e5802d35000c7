"""Loads, merges and table maintenance on Parquet tables.

Merge logic is pure (old state + input -> new state, as DataFrames); writing is separate.
A job never overwrites a path it is reading: new state goes to a fresh version folder, or
only the affected partitions are replaced from a staged copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def merge_insert_new(target_keys: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    """Insert-only MERGE: source rows whose key the target lacks. Repeats inside the source
    all land (the merge compares with the target only)."""
    if target_keys is None:
        return source
    return source.join(target_keys.select(key).distinct(), key, "left_anti")


def first_file_rows(batch: DataFrame, key: str, order: str) -> DataFrame:
    """Rows of a multi-file batch that a file-by-file insert-only load in ``order`` would add:
    those from the earliest file holding their key. One partial aggregate per key and a join
    back replace one merge per file; a key repeated across many rows is combined map-side,
    and the join back is split by adaptive skew handling if one key is very large."""
    first = batch.groupBy(F.col(key).alias("__key")).agg(F.min(order).alias("__first"))
    joined = batch.join(first, F.col(key).eqNullSafe(F.col("__key")), "inner")
    return joined.where(F.col(order) == F.col("__first")).drop("__key", "__first")


def merge_upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in the source, insert the rest; columns only one side
    has are kept and NULL-filled on the other."""
    kept = target.join(source.select(key).distinct(), key, "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def merge_into_partitions(spark: SparkSession, source: DataFrame, target_path: str, keys: Sequence[str],
                          partition_col: str, staging_root: str) -> None:
    """MERGE into a stored Parquet table: source rows replace stored rows of the same key and others are added.

    ``partition_col`` must depend on the keys, so that a stored row and its replacement share a partition. Only
    partitions named in the source are read and rewritten; the files of all others stay as they are. NULL
    matches NULL in keys and partitions. The source has one row per key; an empty source changes nothing.
    """
    named = source.select(F.col(partition_col).cast("string").alias(partition_col)).distinct()
    values = [r[0] for r in named.collect()]  # as many as the source has partitions
    if not values:
        return
    target = spark.read.schema(source.schema).parquet(target_path)
    in_source = F.col(partition_col).isin([F.lit(v).cast(source.schema[partition_col].dataType) for v in values if v is not None])
    touched = target.where(in_source | F.col(partition_col).isNull() if None in values else in_source)
    replaced = source.select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    merged = touched.join(replaced, same, "left_anti").unionByName(source)
    replace_partitions(spark, merged.hint("rebalance", partition_col), target_path, partition_col, named, staging_root)


def rows_after_cursor(source: DataFrame, target: DataFrame | None, cursor: str, full_refresh: bool = False) -> DataFrame:
    """Incremental rows: strictly after the target's latest ``cursor``; everything when the
    target is absent or empty, or on a full refresh. Only the one-value maximum reaches the
    driver."""
    if full_refresh or target is None:
        return source
    latest = target.agg(F.max(cursor).cast("string")).first()[0]  # as text: no shift by the driver's time zone
    return source if latest is None else source.where(F.col(cursor) > F.lit(latest).cast(source.schema[cursor].dataType))


def replace_interval(target: DataFrame, source: DataFrame, ts: str, start: str, end: str) -> DataFrame:
    """Delete target rows in [start, end) and insert the source rows in it. Rows with a NULL
    time stay in the target."""
    inside = (F.col(ts) >= F.lit(start).cast("timestamp_ntz")) & (F.col(ts) < F.lit(end).cast("timestamp_ntz"))
    return target.where(~F.coalesce(inside, F.lit(False))).unionByName(source.where(inside))


def delete_insert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Replace whole key groups: drop target rows whose key occurs in the source (NULL keys
    remove nothing), then add every source row."""
    keys = source.select(key).where(F.col(key).isNotNull()).distinct()
    return target.join(keys, key, "left_anti").unionByName(source)


def rollback(target: DataFrame, predicates: dict[str, object]) -> DataFrame:
    """Remove the rows matching every (column = value) pair; rows with NULLs there stay."""
    match = F.lit(True)
    for c, v in predicates.items():
        match = match & (F.col(c) == F.lit(v))
    return target.where(~F.coalesce(match, F.lit(False)))


def merge_snapshots(history: DataFrame | None, captures: DataFrame, key: str, check_cols: Sequence[str],
                    at: str) -> DataFrame:
    """Type 2 history: apply captures (``at`` = capture time, newer than the history's open
    rows) in time order. A change in the checked columns (NULL-safe) closes the open row at
    the capture time and opens a new version; a key missing from a capture stays open.

    Closed history rows pass through untouched; open rows and the captures meet in one window
    per key.
    """
    caps = captures.select(F.col(key), *check_cols, F.col(at).alias("__at")).distinct()
    if history is not None:
        closed = history.where(F.col("valid_to").isNotNull())
        open_rows = history.where(F.col("valid_to").isNull()).select(F.col(key), *check_cols,
                                                                     F.col("valid_from").alias("__at"))
        caps = open_rows.unionByName(caps)
    # Of different rows for one key in one capture, the smallest by the checked columns counts.
    one = Window.partitionBy(key, "__at").orderBy(*[F.col(c).asc_nulls_last() for c in check_cols])
    caps = caps.withColumn("__nth", F.row_number().over(one)).where("__nth = 1").drop("__nth")
    order = [F.col("__at")]
    w = Window.partitionBy(key).orderBy(*order)
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    changed = caps.withColumn("__first", F.lag("__at").over(w).isNull()).withColumn("__same", same)
    versions = changed.where(F.col("__first") | ~F.col("__same"))
    w2 = Window.partitionBy(key).orderBy(*order)
    out = versions.select(F.col(key), *check_cols, F.col("__at").alias("valid_from"),
                          F.lead("__at").over(w2).alias("valid_to"))
    if history is not None:
        out = closed.select(*out.columns).unionByName(out)
    return out


def file_verdicts(rows: DataFrame, file_col: str, strict_ok: Column, reject_if: Column) -> DataFrame:
    """Per file: 'rejected' when any row meets ``reject_if``, 'strict' when every row meets
    ``strict_ok``, else 'soft'. A partial aggregate per file; files are never held whole."""
    per_file = rows.groupBy(file_col).agg(
        F.bool_or(F.coalesce(reject_if, F.lit(False))).alias("__reject"),
        F.bool_and(F.coalesce(strict_ok, F.lit(False))).alias("__strict"),
    )
    return per_file.select(file_col, F.when(F.col("__reject"), "rejected").when(F.col("__strict"), "strict")
                           .otherwise("soft").alias("verdict"))


def replace_partitions(spark: SparkSession, new_content: DataFrame, target_path: str, partition_col: str,
                       affected: DataFrame, staging_root: str) -> None:
    """Overwrite only the affected partitions of a Parquet table.

    ``new_content`` is the full new content of the affected partitions; it is staged first
    (the table is being read), then swapped in with a dynamic partition overwrite. An affected
    partition with no new rows is emptied with a static INSERT OVERWRITE of that partition.
    ``affected`` holds one row per affected partition value (a small, bounded set).
    """
    staged = f"{staging_root}/staged-{uuid.uuid4().hex}"
    new_content.write.mode("overwrite").partitionBy(partition_col).parquet(staged)
    content = spark.read.schema(new_content.schema).parquet(staged)  # a staged copy may hold no file at all
    (content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(target_path))
    present = content.select(F.col(partition_col).cast("string").alias("__present")).distinct()
    gone = affected.join(present, F.col(partition_col).cast("string").eqNullSafe(F.col("__present")), "left_anti")
    emptied = [r[0] for r in gone.collect()]
    if emptied:
        table = f"replace_{uuid.uuid4().hex}"
        spark.catalog.createTable(table, path=target_path, source="parquet")
        try:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            nothing = spark.createDataFrame([], spark.table(table).drop(partition_col).schema)
            for value in emptied:
                name = "NULL" if value is None else f"'{value}'"
                spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition_col} = {name}) SELECT * FROM {{nothing}}",
                          nothing=nothing)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
