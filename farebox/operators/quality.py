"""Data-quality checks. A row check counts (or returns) violating rows and passes when there
are none. Row rules over one table are fused into a single aggregate, so a suite of rules
costs one scan; key checks cost one shuffle on the key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def violation_counts(df: DataFrame, rules: Mapping[str, Column], name_col: str = "rule",
                     count_col: str = "violations") -> DataFrame:
    """One row per rule with the number of rows breaking it. A rule that evaluates to NULL
    passes, as data tests do."""
    aggs = [F.count_if(F.coalesce(~rule, F.lit(False))).alias(f"r{i}") for i, rule in enumerate(rules.values())]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{name}', r{i}" for i, name in enumerate(rules))
    return wide.selectExpr(f"stack({len(rules)}, {stack}) as ({name_col}, {count_col})")


def not_null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, rows where it is NULL (column_name, violations)."""
    return violation_counts(df, {c: F.col(c).isNotNull() for c in cols}, name_col="column_name")


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "occurrences") -> DataFrame:
    """Key values occurring more than once; NULL is a value like any other."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def accepted_value_violations(df: DataFrame, c: str, accepted: Sequence, count_col: str = "rows") -> DataFrame:
    """One row per value outside ``accepted`` with its row count; NULL passes."""
    return (df.where(F.col(c).isNotNull() & ~F.col(c).isin(list(accepted)))
              .groupBy(c).agg(F.count(F.lit(1)).alias(count_col)))


def orphan_rows(df: DataFrame, c: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL ``c`` has no ``key`` in ``parent`` (an anti join)."""
    keys = parent.select(F.col(key).alias("__parent_key")).distinct()
    return df.where(F.col(c).isNotNull()).join(keys, F.col(c) == F.col("__parent_key"), "left_anti")


def scalar_checks(spark: SparkSession, checks: Sequence[tuple[str, Column, DataFrame, int]]) -> DataFrame:
    """Each check is (name, aggregate expression, table, expected value). The aggregates run
    as one-row jobs and the results are unioned (no data reaches the driver)."""
    parts = []
    for name, expr, table, expected in checks:
        parts.append(table.agg(expr.cast("bigint").alias("value"))
                     .select(F.lit(name).alias("check_name"), "value",
                             F.lit(expected).cast("bigint").alias("expected")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.coalesce(F.col("value") == F.col("expected"), F.lit(False)))


def freshness(df: DataFrame, ts: str, now: datetime, warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Newest time not after ``now``, its age in hours and a pass/warn/error grade."""
    now_lit = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")  # as text: no shift by the driver's time zone
    newest = df.where(F.col(ts) <= now_lit).agg(F.max(ts).alias("newest"))
    age = (F.unix_micros(now_lit.cast("timestamp")) - F.unix_micros(F.col("newest").cast("timestamp"))) / F.lit(3.6e9)
    return (newest.withColumn("age_hours", age.cast("double"))
                  .withColumn("status", F.when(F.col("age_hours") <= warn_hours, "pass")
                                         .when(F.col("age_hours") <= error_hours, "warn").otherwise("error")))


def contract_differences(spark: SparkSession, schema: T.StructType, contract: Mapping[str, str]) -> DataFrame:
    """Compare a schema with declared (name -> SQL type) columns, case-insensitively.

    Only the schema is read, never the data. One row per difference: missing, unexpected, type.
    """
    actual = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in schema.fields}
    declared = {k.lower(): (k, T.DataType.fromDDL(v).simpleString()) for k, v in contract.items()}
    rows = []
    for low, (name, typ) in declared.items():
        if low not in actual:
            rows.append((name, typ, None, "missing"))
        elif actual[low][1] != typ:
            rows.append((name, typ, actual[low][1], "type"))
    for low, (name, typ) in actual.items():
        if low not in declared:
            rows.append((name, None, typ, "unexpected"))
    out_schema = "column_name string, expected string, actual string, problem string"
    return spark.createDataFrame(rows, out_schema)


class ContractViolation(ValueError):
    pass


def enforce_contract(df: DataFrame, contract: Mapping[str, str]) -> DataFrame:
    """Return ``df`` unchanged when its columns match the contract exactly, else raise."""
    declared = {k.lower(): T.DataType.fromDDL(v).simpleString() for k, v in contract.items()}
    actual = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
    if declared != actual:
        diff = sorted(set(declared.items()) ^ set(actual.items()))
        raise ContractViolation(f"columns differ from the contract: {diff}")
    return df


def write_under_contract(df: DataFrame, contract: Mapping[str, str], path: str) -> None:
    """Write a table whose columns match the contract; with any difference raise and write nothing."""
    enforce_contract(df, contract).write.parquet(path)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, non-NULL count and share, exact distinct non-NULL values, has_value and
    not_constant.

    Columns are stacked into (column, value) pairs and de-duplicated with a partial aggregate,
    so the distinct counts need one shuffle of distinct pairs rather than one per column.
    """
    cols = df.columns
    total = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    counts = total.selectExpr("rows", f"stack({len(cols)}, {stack}) as (column_name, non_null)")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    out = counts.join(distinct, "column_name", "left").fillna({"distinct_values": 0})
    return out.select(
        "column_name", "rows", "non_null",
        F.try_divide(F.col("non_null").cast("double"), F.col("rows").cast("double")).alias("non_null_share"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        (F.col("non_null") > 0).alias("has_value"),
        (F.col("distinct_values") > 1).alias("not_constant"),
    )


def compare_tables(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Row counts, multiset differences both ways and distinct key counts of two tables with
    the same columns; NULLs compare equal.

    Both tables are tagged, unioned and grouped by every column once, so the comparison is a
    single shuffle of (partially aggregated) distinct rows.
    """
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b"))
               .unionByName(b.select(*cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("__a").alias("ca"), F.sum("__b").alias("cb"))
    out = per_row.agg(
        F.coalesce(F.sum("ca"), F.lit(0)).cast("bigint").alias("rows_a"),
        F.coalesce(F.sum("cb"), F.lit(0)).cast("bigint").alias("rows_b"),
        F.coalesce(F.sum(F.greatest(F.col("ca") - F.col("cb"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_a"),
        F.coalesce(F.sum(F.greatest(F.col("cb") - F.col("ca"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_b"),
        F.count_distinct(F.when(F.col("ca") > 0, F.col(key))).alias("distinct_a"),
        F.count_distinct(F.when(F.col("cb") > 0, F.col(key))).alias("distinct_b"),
    )
    return out.withColumn("equal", (F.col("only_in_a") == 0) & (F.col("only_in_b") == 0))


def status_of(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
