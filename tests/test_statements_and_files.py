"""CSV type inference, SQL with parameters, landing views, contracts and the duration model on small rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from farebox.operators.quality import ContractViolation, write_under_contract
from farebox.operators.statements import append_run, latest_run_view, run_sql
from farebox.plans import reports, scoring
from farebox.session import run_folder
from farebox.sources.files import column_types, read_csv_inferred


def test_one_odd_value_changes_a_columns_type(spark):
    rows = [("a", "1", "1", "2019-01-01 00:00:00", None, "9" * 18), ("a", "-2", "1e0", "2019-02-28 23:59:59", "", "9" * 19),
            ("b", "3", " 1", "2019-02-30 00:00:00", "NaN", "1"), ("b", "", "7", "", "-0.5", "1")]
    table = spark.createDataFrame(rows, "f string, whole string, mixed string, time string, rare string, long string")
    got = {(r.f, r.column_name): tuple(r)[2:] for r in column_types(table, "f").collect()}
    assert got == {
        ("a", "whole"): (2, "bigint", "bigint"), ("b", "whole"): (1, "bigint", "bigint"),
        ("a", "mixed"): (2, "double", "string"), ("b", "mixed"): (2, "string", "string"),
        ("a", "time"): (2, "timestamp", "string"), ("b", "time"): (1, "string", "string"),
        ("a", "rare"): (0, None, "double"), ("b", "rare"): (2, "double", "double"),
        ("a", "long"): (2, "double", "double"), ("b", "long"): (2, "bigint", "double")}
    assert column_types(table.limit(0), "f").count() == 0


def test_csv_files_are_read_in_inferred_types(spark, tmp_path):
    (tmp_path / "one.csv").write_text("n,t,s\n1,2019-01-01 10:00:00,x\n,,\n")
    (tmp_path / "two.csv").write_text("n,t,s\n2.5,2019-01-02 10:00:00, y\n")
    found = read_csv_inferred(spark, str(tmp_path), ["n", "t", "s"])
    assert [f.dataType.simpleString() for f in found.schema] == ["string", "double", "timestamp_ntz", "string"]
    assert {tuple(r) for r in found.collect()} == {
        ("one.csv", 1.0, dt.datetime(2019, 1, 1, 10), "x"), ("one.csv", None, None, None), ("two.csv", 2.5, dt.datetime(2019, 1, 2, 10), " y")}


def test_sql_parameters_are_values(spark):
    names = spark.createDataFrame([("x' OR '1'='1", 1), ("x", 2)], "name string, n int")
    assert [r.n for r in run_sql(spark, "SELECT n FROM {names} WHERE name = :name", {"names": names}, name="x' OR '1'='1").collect()] == [1]


def test_flows_within_a_period(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    everything, some = (reports.zone_pair_flows(spark, folder, *period).groupBy("month").sum("trips").collect()
                        for period in ((), (dt.datetime(2019, 3, 1), dt.datetime(2019, 5, 1))))
    expected = {r[0]: r[1] for r in everything if dt.date(2019, 3, 1) <= r[0] < dt.date(2019, 5, 1)}
    assert expected and {r[0]: r[1] for r in some} == expected


def test_view_shows_later_runs_and_retries_add_nothing(spark):
    root = run_folder(spark, "view-test")
    table = "view_test_" + root.rsplit("/", 1)[-1]
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "file string, n int")
    append_run(rows, table, 1, f"{root}/rows")
    latest_run_view(spark, f"{table}_now", table, ["file"])
    for _ in range(2):
        append_run(rows.where("file = 'a'").limit(1), table, 2, f"{root}/rows")
    assert spark.table(table).count() == 5
    assert sorted((str(r.file), r.run) for r in spark.table(f"{table}_now").collect()) == [("None", 1), ("a", 2), ("b", 1)]


def test_a_broken_contract_writes_nothing(spark):
    path = f"{run_folder(spark, 'contract-test')}/t"
    with pytest.raises(ContractViolation):
        write_under_contract(spark.range(3), {"id": "int"}, path)
    assert not os.path.exists(path)
    write_under_contract(spark.range(3), {"ID": "bigint"}, path)
    assert spark.read.parquet(path).count() == 3


def test_duration_model_beats_the_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    trips = scoring.with_duration(spark.read.parquet(f"{folder}/green_trips.parquet"))
    mean = trips.where("lpep_pickup_datetime < '2020-07-01'").agg({"duration_minutes": "avg"}).first()[0]
    found = scoring.trip_duration_model(spark, folder).toPandas()
    assert len(found) == trips.where("lpep_pickup_datetime >= '2020-07-01'").count() and found.predicted_duration.notna().all()
    error = (found.duration_minutes - found.predicted_duration).abs().mean()
    assert error <= 0.6 * (found.duration_minutes - mean).abs().mean()


def test_exported_copies_agree_if_sums_change_when_computed_again(spark):
    changing = F.udf(lambda: random.random(), "double").asNondeterministic()
    copies = reports.export_copies(spark.range(20).withColumn("total", changing()), run_folder(spark, "export-test"))
    written, again = (sorted(map(tuple, c.collect())) for c in copies)
    assert written == again and len(written) == 20
