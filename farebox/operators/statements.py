"""SQL statements over named DataFrames, and stored tables and views built from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame], **parameters: object) -> DataFrame:
    """The result of a SQL text that names its tables as ``{name}`` and its parameters as ``:name``.

    Parameters are bound as values, never pasted into the text. No view is left behind.
    """
    return spark.sql(text, args=parameters, **tables)


def append_run(rows: DataFrame, table: str, run: int, path: str) -> None:
    """Append one delivery to a landing table at ``path``, marked with its run.

    Landed rows are never changed. A run that has landed already adds nothing, so it can be retried.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(table) and not spark.table(table).where(F.col("run") == run).isEmpty():
        return
    rows.withColumn("run", F.lit(run)).write.format("parquet").mode("append").partitionBy("run").option("path", path).saveAsTable(table)


def latest_run_view(spark: SparkSession, view: str, table: str, keys: list[str]) -> None:
    """Define a view of a landing table with only the rows of the latest run that delivered each key.

    The view holds the statement, not its result, so later deliveries show without a new definition.
    Only one row per key, task and run is shuffled to find the latest runs.
    """
    names = ", ".join(keys)
    spark.sql(f"""CREATE OR REPLACE VIEW {view} AS
        SELECT landed.* FROM {table} landed
        LEFT SEMI JOIN (SELECT {names}, max(run) AS run FROM {table} GROUP BY {names}) latest
        ON landed.run = latest.run AND {" AND ".join(f"landed.{k} <=> latest.{k}" for k in keys)}""")
