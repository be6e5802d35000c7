"""Nested documents: flatten structs to snake_case columns and split lists into child tables
linked by parent id and list position, plus key/value property extraction."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snake_case(name: str) -> str:
    """'Trip_Pickup_DateTime' -> 'trip_pickup_date_time', 'commonName' -> 'common_name'."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    return re.sub(r"_+", "_", s.replace(" ", "_")).strip("_").lower()


def normalize_nested(df: DataFrame, name: str, id_col: str) -> dict[str, DataFrame]:
    """Split a nested table into a parent table of its scalar columns and one child table per
    list column, named ``{name}__{column}``.

    Child rows carry ``parent_id`` (the parent's ``id_col``), ``list_idx`` (0-based position)
    and a stable ``row_id`` hashed from both, so reruns give the same ids. Struct elements
    become snake_case columns; scalar elements a ``value`` column. NULL or empty lists give no
    child rows. Work is a narrow explode per list: no shuffle.
    """
    tables = {}
    scalar = [f for f in df.schema.fields if not isinstance(f.dataType, T.ArrayType)]
    tables[name] = df.select(*[F.col(f.name).alias(snake_case(f.name)) for f in scalar])
    for f in df.schema.fields:
        if not isinstance(f.dataType, T.ArrayType):
            continue
        exploded = df.select(F.col(id_col).alias("parent_id"), F.posexplode(F.col(f.name)).alias("list_idx", "__el"))
        element = f.dataType.elementType
        if isinstance(element, T.StructType):
            fields = [F.col(f"__el.{e.name}").alias(snake_case(e.name)) for e in element.fields]
        else:
            fields = [F.col("__el").alias("value")]
        child = exploded.select(
            "parent_id", F.col("list_idx").cast("int").alias("list_idx"), *fields,
            F.md5(F.concat_ws("|", F.col("parent_id").cast("string"), F.lit(f.name),
                              F.col("list_idx").cast("string"))).alias("row_id"))
        tables[f"{name}__{snake_case(f.name)}"] = child
    return tables


def extract_property(children: DataFrame, key: str, value_type: str = "bigint", key_col: str = "key",
                     value_col: str = "value") -> DataFrame:
    """Rows of a key/value child table holding ``key`` (exact match), with the value cast;
    values that are not whole numbers give NULL."""
    picked = children.where(F.col(key_col) == F.lit(key))
    if value_type in ("bigint", "int"):
        v = F.when(F.col(value_col).rlike(r"^-?[0-9]+$"), F.col(value_col).try_cast(value_type))
    else:
        v = F.col(value_col).try_cast(value_type)
    return picked.withColumn("property_value", v)
