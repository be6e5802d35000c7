"""Lookup joins. Spark broadcasts a lookup when its measured size is below its own threshold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def enrich_lookup(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, columns: Mapping[str, str],
                  how: str = "left", defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Add ``columns`` (dim column -> output name) from a lookup matched on one key.

    ``defaults`` fills output columns when no lookup row matches.
    """
    key = "__lookup_key"
    picked = dim.select(F.col(right_on).alias(key), *[F.col(src).alias(dst) for src, dst in columns.items()])
    # One lookup row per key keeps the join from multiplying trips.
    picked = picked.dropDuplicates([key])
    out = df.join(picked, F.col(left_on) == F.col(key), how).drop(key)
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out


def enrich_roles(df: DataFrame, dim: DataFrame, key: str, roles: Mapping[str, str],
                 columns: Sequence[str], how: str = "left") -> DataFrame:
    """Join one dimension several times, once per role: ``roles`` maps a column of ``df``
    to the prefix of the columns it brings (e.g. pickup_location_id -> pickup_)."""
    small = dim.select(key, *columns).dropDuplicates([key])
    out = df
    for col_name, prefix in roles.items():
        k = f"__{prefix}key"
        side = small.select(F.col(key).alias(k), *[F.col(c).alias(f"{prefix}{c}") for c in columns])
        out = out.join(side, F.col(col_name) == F.col(k), how).drop(k)
    return out
