"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from farebox.session import run_folder


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs a
    few tasks instead of the whole lineage, and a table used twice is computed once.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def summed_vectors(df: DataFrame, column: str, kind: type) -> np.ndarray | None:
    """64-bit sum of equally long vectors of integers, kept as bytes in ``column``, as a tree over the tasks; None without rows."""
    return df.select(column).rdd.map(lambda r: np.frombuffer(r[0], kind).astype(np.int64)).treeAggregate(
        None, _added, _added, depth=3)


def _added(left: np.ndarray | None, right: np.ndarray | None) -> np.ndarray | None:
    if left is None or right is None:
        return right if left is None else left
    return left + right
