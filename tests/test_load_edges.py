"""Edges of loads and checks on hand-made rows."""

import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farebox.functions.columns import haversine_miles
from farebox.operators.loads import merge_snapshots, replace_partitions, rows_after_cursor
from farebox.operators.quality import freshness


def test_partition_left_without_rows_is_emptied(spark, tmp_path):
    target = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "v int, day string")
    rows.write.partitionBy("day").parquet(target)
    affected = spark.createDataFrame([("b",)], "day string")
    replace_partitions(spark, rows.where("v > 9"), target, "day", affected, str(tmp_path))
    assert [tuple(r) for r in spark.read.schema(rows.schema).parquet(target).collect()] == [(1, "a")]


@pytest.fixture
def far_zone():
    """A driver whose clock is not on UTC."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
def test_times_do_not_depend_on_the_drivers_zone(spark, far_zone, kind):
    rows = spark.sql(f"SELECT CAST(t AS {kind}) AS t FROM VALUES ('2024-01-01 10:00:00'), ('2024-01-01 11:00:00') AS x(t)")
    assert rows_after_cursor(rows, rows.where("t < '2024-01-01 10:30:00'"), "t").count() == 1
    assert freshness(rows, "t", datetime(2024, 1, 1, 12)).first()["age_hours"] == 1.0


def test_distance_without_a_coordinate_is_null(spark):
    row = spark.range(1).select(haversine_miles(F.lit(1.0), F.lit(None).cast("double"), F.lit(2.0), F.lit(2.0)).alias("a"),
                                haversine_miles(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(180.0)).alias("b")).first()
    assert row["a"] is None and 12_400 < row["b"] < 12_460


def test_one_version_per_key_and_capture(spark):
    captures = spark.createDataFrame([(2, "Bronx", 1), (2, None, 1), (2, "Queens", 2)], "id int, borough string, at int")
    assert [tuple(r) for r in merge_snapshots(None, captures, "id", ["borough"], "at").orderBy("valid_from").collect()] == [
        (2, "Bronx", 1, 2), (2, "Queens", 2, None)]
