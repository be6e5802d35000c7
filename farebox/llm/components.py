"""Connected components of a table of links, by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every id in links ``a``, ``b``.

    Each round takes the smallest label among neighbours and then that label's own label, so long
    chains shrink quickly. Labels stay in tables; only the number of changes reaches the driver.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")), "components")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component"))
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lowered = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("id").alias("new"), F.col("component").alias("far"))
        moved = saved(lowered.join(jump, "new", "left").select("id", "old", F.least("new", "far").alias("component")), "components")
        labels = moved.select("id", "component")
        if moved.where("old != component").isEmpty():
            return labels
