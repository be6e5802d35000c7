"""Merges that leave other partitions' files alone, and streaks of events joined across time slices."""

import datetime as dt
import glob
import os
import random

from pyspark.sql import functions as F

from farebox.operators.loads import merge_into_partitions
from farebox.operators.windows import streaks
from farebox.session import run_folder

SCHEMA = "id int, day date, amount double"


def files_of(path: str) -> dict[str, float]:
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/day=*/*.parquet")}


def test_merge_rewrites_only_the_days_it_touches(spark):
    root = run_folder(spark, "merge-test")
    path, (one, two, three) = f"{root}/t", (dt.date(2020, 1, n) for n in (1, 2, 3))
    stored = [(1, one, 1.0), (2, one, 2.0), (1, two, 3.0), (None, two, 4.0), (7, None, 5.0), (8, None, 6.0)]
    spark.createDataFrame(stored, SCHEMA).write.partitionBy("day").parquet(path)
    before = files_of(path)
    delivery = spark.createDataFrame([(None, two, 40.0), (7, None, 50.0), (9, three, 9.0)], SCHEMA)
    expected = {(1, one, 1.0), (2, one, 2.0), (1, two, 3.0), (None, two, 40.0), (7, None, 50.0), (8, None, 6.0), (9, three, 9.0)}
    for source in (delivery, delivery, delivery.limit(0)):
        merge_into_partitions(spark, source, path, ["id", "day"], "day", root)
        rows = spark.read.schema(delivery.schema).parquet(path).select("id", "day", "amount").collect()
        assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    after = files_of(path)
    untouched = {f: t for f, t in before.items() if "day=2020-01-01" in f}
    assert untouched and untouched.items() <= after.items()
    assert not any("day=2020-01-02" in f and f in after for f in before)


def test_streaks_do_not_depend_on_slices(spark):
    draw, start = random.Random(5), dt.datetime(2020, 1, 1)
    rows = [(draw.choice([None, 1, 1, 1, 2]), start + dt.timedelta(seconds=draw.randrange(0, 40_000, 20))) for _ in range(900)]
    rows += [(3, start + dt.timedelta(seconds=s)) for s in (540, 600, 660, 661, 722)] + [(3, None)]
    expected = []
    for key in (None, 1, 2, 3):
        run = []
        for at in sorted(t for k, t in rows if k == key and t is not None) + [None]:
            if run and (at is None or (at - run[-1]).total_seconds() > 60):
                expected.append((key, run[0], run[-1], len(run)))
                run = []
            run.append(at)
    events = spark.createDataFrame(rows, "k int, at timestamp_ntz")
    for slice_seconds in (61, 600, 86_400):
        found = [tuple(r) for r in streaks(events, "at", ["k"], 60, slice_seconds).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)
    assert (3, start + dt.timedelta(seconds=540), start + dt.timedelta(seconds=661), 4) in expected
    assert streaks(events.where(F.lit(False)), "at", ["k"], 60).count() == 0
