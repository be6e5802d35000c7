"""Unions across trip services. All are narrow (no shuffle): columns are aligned by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str, defaults: Mapping[str, Mapping[str, object]] | None = None) -> DataFrame:
    """UNION ALL by name with a tag column naming each input; ``defaults`` adds constant columns
    to the frames that lack them (for example trip_type 1 for street-hail yellow trips)."""
    parts = []
    for tag, df in frames.items():
        extra = (defaults or {}).get(tag, {})
        df = df.withColumns({name: F.lit(value) for name, value in extra.items()}) if extra else df
        parts.append(df.withColumn(tag_col, F.lit(tag)))
    return reduce(lambda a, b: a.unionByName(b), parts)


def union_common(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Keep the columns every frame has (case-insensitive), in the first frame's order."""
    frames = dict(frames)
    first = next(iter(frames.values()))
    shared = [c for c in first.columns
              if all(c.lower() in {x.lower() for x in df.columns} for df in frames.values())]
    return union_tagged({tag: df.select(*shared) for tag, df in frames.items()}, tag_col)


def union_relations(frames: Mapping[str, DataFrame], source_col: str = "_source") -> DataFrame:
    """Keep every column of every frame, NULL where a frame lacks it, recording the origin.

    Columns match case-insensitively; when frames disagree on a column's type, the widest
    common type is used.
    """
    canon: dict[str, str] = {}
    renamed = {}
    for tag, df in frames.items():
        cols = []
        for c in df.columns:
            name = canon.setdefault(c.lower(), c)
            cols.append(F.col(c).alias(name))
        renamed[tag] = df.select(*cols).withColumn(source_col, F.lit(tag))
    ordered = [source_col]
    for df in renamed.values():
        ordered += [c for c in df.columns if c not in ordered]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), renamed.values())
    return out.select(*ordered)


def rename_prefixed(df: DataFrame, renames: Sequence[tuple[str, str]]) -> DataFrame:
    return df.withColumnsRenamed(dict(renames))
