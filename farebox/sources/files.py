"""File sources: monthly trip files, CSV with inferred types, by-name unions of
drifting Parquet files and JSON envelopes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def month_of_file(name: Column) -> Column:
    """'YYYY-MM' from a monthly file name such as yellow_tripdata_2019-04.parquet."""
    return F.regexp_extract(name, r"(\d{4}-\d{2})", 1)


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def month_range(start: str, end: str) -> list[str]:
    """Months 'YYYY-MM' from ``start`` to ``end``, both included."""
    y, m = map(int, start.split("-"))
    ey, em = map(int, end.split("-"))
    out = []
    while (y, m) <= (ey, em):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def read_months(spark: SparkSession, root: str, service: str, start: str, end: str, schema: T.StructType,
                fmt: str = "parquet") -> DataFrame:
    """Every monthly file ``{service}_tripdata_YYYY-MM.{fmt}`` under ``root`` from ``start`` to
    ``end`` in one scan. A brace glob matches only the files that exist, so missing months are
    skipped; each row carries its file name."""
    months = ",".join(month_range(start, end))
    pattern = f"{root.rstrip('/')}/{service}_tripdata_{{{months}}}.{fmt}"
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    try:
        df = reader.format(fmt).load(pattern)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema.add("source_file", "string"))
        raise
    return df.withColumn("source_file", F.col("_metadata.file_name"))


CSV_TYPES = {"bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz"}
"""Types that are looked for, in this order, and what they are read as. Times are wall-clock times."""


def _fits(text: Column) -> dict[str, Column]:
    """Whether a filled value can be read as each of ``CSV_TYPES``. White space is never trimmed."""
    time = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & text.try_cast("timestamp_ntz").isNotNull()
    return {"bigint": text.rlike("^-?[0-9]+$") & text.try_cast("bigint").isNotNull(),
            "double": text.rlike(r"^(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|NaN)$"), "timestamp": time}


def _first_type(filled: Column, fits: Mapping[str, Column]) -> Column:
    found = F.when(filled == 0, F.lit(None).cast("string"))
    for name in CSV_TYPES:
        found = found.when(fits[name], name)
    return found.otherwise("string")


def column_types(rows: DataFrame, file: str) -> DataFrame:
    """Types of text columns, by file and over all files: one row per file and column.

    ``filled_values`` counts values that are neither NULL nor empty. ``file_type`` is the first of
    ``CSV_TYPES`` that all of them fit in the file, else string; ``table_type`` is the same over all
    files. Every row counts, in one aggregate; what is known of a file merges into what is known of all.
    """
    columns = [c for c in rows.columns if c != file]
    measures = []
    for i, c in enumerate(columns):
        text = F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`"))
        measures += [F.count(text).alias(f"filled{i}"),
                     *[F.coalesce(F.bool_and(F.when(text.isNotNull(), ok)), F.lit(True)).alias(f"{name}{i}") for name, ok in _fits(text).items()]]
    by_file = rows.groupBy(file).agg(*measures)
    each = by_file.select(file, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"filled{i}").alias("filled"), *[F.col(f"{t}{i}").alias(t) for t in CSV_TYPES])
        for i, c in enumerate(columns)])))
    whole = each.groupBy(F.col("column_name").alias("its_column")).agg(
        _first_type(F.sum("filled"), {t: F.bool_and(t) for t in CSV_TYPES}).alias("table_type"))
    return each.join(whole, F.col("column_name") == F.col("its_column")).select(
        file, "column_name", F.col("filled").alias("filled_values"),
        _first_type(F.col("filled"), {t: F.col(t) for t in CSV_TYPES}).alias("file_type"), "table_type")


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """CSV files with a header as text columns exactly as written, with each row's file name."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).option("header", True).csv(path).withColumn("source_file", F.col("_metadata.file_name"))


def read_csv_inferred(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """CSV files with a header, each column in the type that all values of all files fit."""
    rows = read_csv_text(spark, path, columns)
    types = {r[0]: r[1] for r in column_types(rows, "source_file").select("column_name", "table_type").distinct().collect()}
    return rows.select("source_file", *[F.when(F.col(c) != "", F.col(c)).cast(CSV_TYPES.get(types.get(c), "string")).alias(c) for c in columns])


def read_parquet_by_name(spark: SparkSession, paths: Sequence[str], read_schema: T.StructType,
                         output_schema: T.StructType) -> DataFrame:
    """Union Parquet files whose columns differ, by column name, in one scan.

    ``read_schema`` names every column with the widest type any file stores it as; columns a
    file lacks read as NULL and narrower stored types (int as double, say) are widened by the
    reader. The result is cast to ``output_schema`` (whole doubles become integers exactly).
    """
    df = spark.read.schema(read_schema).parquet(*paths)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in output_schema.fields])


def read_json_records(spark: SparkSession, path: str, selector: str, schema: T.StructType) -> DataFrame:
    """Records inside a JSON envelope: ``selector`` names the array field holding them."""
    envelope = T.StructType([T.StructField(selector, T.ArrayType(schema))])
    docs = spark.read.schema(envelope).option("multiLine", True).json(path)
    return docs.select(F.inline(F.col(selector)))
