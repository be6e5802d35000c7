"""Small hand-built cases for the operators' edge rules."""

import datetime as dt

import numpy as np

from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.operators import aggregates, loads, nested, quality, scoring, windows

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_base_id_rule(spark):
    df = spark.createDataFrame([("B02884",), ("B00003",), ("B00010",), ("b0x",), (" B 12 ",)], "b string")
    got = dict(rows(df.select("b", C.base_id("b").alias("id"))))
    assert got["B02884"] == "s/b44"
    assert got["B00003"] == "a/003"
    assert got["B00010"] == "e/00a"
    assert got["b0x"] is None


def test_minutes_crossed_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 59), dt.datetime(2024, 1, 1, 0, 1, 1)),
                                (dt.datetime(2024, 1, 1, 0, 5, 0), dt.datetime(2024, 1, 1, 0, 3, 30))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(C.minutes_crossed("a", "b")).collect()] == [1, -2]


def test_row_hash_separates_fields_and_nulls(spark):
    df = spark.createDataFrame([(1, 23), (12, 3), (None, 1), (1, None)], "a int, b int")
    hashes = [r[0] for r in df.select(C.row_hash(["a", "b"])).collect()]
    assert len(set(hashes)) == 4


def test_strict_parsers(spark):
    df = spark.createDataFrame([("1",), ("1.0",), (" 1",), ("-7",), ("two",), ("1e0",)], "v string")
    assert [r[0] for r in df.select(C.parse_integer("v")).collect()] == [1, None, None, -7, None, None]
    ts = spark.createDataFrame([("2019-02-30 00:00:00",), ("2019-13-01 00:00:00",), ("2019-02-28 10:00:00",),
                                ("01/15/2019 08:30 AM",)], "v string")
    assert [r[0] for r in ts.select(C.parse_wallclock("v")).collect()] == [None, None, dt.datetime(2019, 2, 28, 10), None]
    d = spark.createDataFrame([("NaN",), ("2.5",), ("",), ("x",)], "v string")
    got = [r[0] for r in d.select(C.parse_double("v")).collect()]
    assert np.isnan(got[0]) and got[1:] == [2.5, None, None]


def test_rank_functions_on_ties(spark):
    df = spark.createDataFrame([("g", 95, 1), ("g", 90, 2), ("g", 90, 3), ("g", 85, 4)], "k string, s int, id int")
    out = windows.rank_rows(df, ["k"], [F.col("s").desc()], [F.col("id").asc()])
    got = sorted(rows(out, "id", "row_num", "rank", "dense_rank"))
    assert [g[2] for g in got] == [1, 2, 2, 4]
    assert [g[3] for g in got] == [1, 2, 2, 3]
    assert [g[1] for g in got] == [1, 2, 3, 4]


def test_sessions_merge_events_exactly_one_gap_apart(spark):
    ts = [T0, T0 + dt.timedelta(seconds=60), T0 + dt.timedelta(seconds=121)]
    df = spark.createDataFrame([("a", t) for t in ts], "k string, t timestamp_ntz")
    out = windows.sessionize(df, "t", ["k"], 60)
    assert [r[0] for r in out.orderBy("t").select("__session").collect()] == [1, 1, 2]


def test_dedup_breaks_ties_with_nulls_last(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, T0, "z"), (1, T0, "y")], "k int, d timestamp_ntz, o string")
    out = windows.deduplicate(df, ["k"], [F.col("d").asc_nulls_last(), F.col("o").asc_nulls_last()])
    assert rows(out, "k", "o") == [(1, "y")]


def test_insert_only_merge_is_idempotent_and_keeps_in_file_repeats(spark):
    batch = spark.createDataFrame([("k1", "2019-01"), ("k1", "2019-01"), ("k1", "2019-02"), ("k2", "2019-02")],
                                  "id string, m string")
    first = loads.first_file_rows(loads.merge_insert_new(None, batch, "id"), "id", "m")
    assert sorted(rows(first)) == [("k1", "2019-01"), ("k1", "2019-01"), ("k2", "2019-02")]
    again = loads.first_file_rows(loads.merge_insert_new(first, batch, "id"), "id", "m")
    assert again.count() == 0


def test_interval_replace_keeps_null_times(spark):
    target = spark.createDataFrame([(1, T0), (2, None), (3, T0 + dt.timedelta(days=40))], "id int, t timestamp_ntz")
    source = spark.createDataFrame([(9, T0 + dt.timedelta(hours=1)), (8, T0 + dt.timedelta(days=50))], "id int, t timestamp_ntz")
    out = loads.replace_interval(target, source, "t", "2024-01-01", "2024-02-01")
    assert sorted(r[0] for r in out.collect()) == [2, 3, 9]


def test_delete_insert_null_key_removes_nothing(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("a", 10), (None, 11)], "k string, v int")
    assert sorted(r[1] for r in loads.delete_insert(target, source, "k").collect()) == [2, 3, 10, 11]


def test_upsert_replaces_and_adds_columns(spark):
    target = spark.createDataFrame([("t1", 1), ("t2", 2)], "trip_id string, v int")
    source = spark.createDataFrame([("t2", 20, "x"), ("t3", 30, "y")], "trip_id string, v int, extra string")
    out = sorted(rows(loads.merge_upsert(target, source, "trip_id"), "trip_id", "v", "extra"))
    assert out == [("t1", 1, None), ("t2", 20, "x"), ("t3", 30, "y")]


def test_type2_history_one_open_row_per_key(spark):
    caps = spark.createDataFrame([
        (1, "A", T0), (2, "B", T0),
        (1, "A", T0 + dt.timedelta(days=1)), (2, "C", T0 + dt.timedelta(days=1)),
        (1, "D", T0 + dt.timedelta(days=2)),
        (1, "D", T0 + dt.timedelta(days=2)),
    ], "id int, borough string, at timestamp_ntz")
    first = loads.merge_snapshots(None, caps.where(F.col("at") <= T0 + dt.timedelta(days=1)), "id", ["borough"], "at")
    hist = loads.merge_snapshots(first, caps.where(F.col("at") > T0 + dt.timedelta(days=1)), "id", ["borough"], "at")
    got = sorted(rows(hist, "id", "borough", "valid_to"), key=lambda r: (r[0], r[1]))
    assert got == [(1, "A", T0 + dt.timedelta(days=2)), (1, "D", None), (2, "B", T0 + dt.timedelta(days=1)), (2, "C", None)]


def test_file_verdicts(spark):
    df = spark.createDataFrame([("f1", True, False), ("f1", True, False), ("f2", False, False), ("f3", True, True)],
                               "f string, ok boolean, bad boolean")
    got = dict(rows(loads.file_verdicts(df, "f", F.col("ok"), F.col("bad"))))
    assert got == {"f1": "strict", "f2": "soft", "f3": "rejected"}


def test_histogram_puts_upper_bound_in_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (4.99,), (5.0,), (100.0,), (-1.0,), (100.5,), (None,)], "x double")
    got = sorted(rows(aggregates.histogram(df, "x", 0.0, 100.0, 20), "bin", "trips"))
    assert got == [(1, 2), (2, 1), (20, 1)]


def test_violation_counts_treat_null_as_pass(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "x int")
    assert rows(quality.violation_counts(df, {"non_negative": F.col("x") >= 0})) == [("non_negative", 1)]


def test_compare_tables_multiset(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, 3)], "k int, v int")
    b = spark.createDataFrame([(1, None), (4, 4)], "k int, v int")
    r = quality.compare_tables(a, b, "k").first()
    assert (r.rows_a, r.rows_b, r.only_in_a, r.only_in_b, r.distinct_a, r.distinct_b, r.equal) == (3, 2, 2, 1, 2, 2, False)


def test_three_stations_give_eight_line_rows(spark):
    df = spark.createDataFrame([("s1", ["a"]), ("s2", ["a", "b", "c"]), ("s3", ["a", "b", "c", "d"]), ("s4", None),
                                ("s5", [])], "id string, lines array<string>")
    tables = nested.normalize_nested(df, "stations", "id")
    assert tables["stations"].count() == 5
    lines = tables["stations__lines"]
    assert lines.count() == 8
    assert rows(lines.where("parent_id = 's2' AND list_idx = 2"), "value") == [("c",)]


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(7)
    vecs = rng.normal(size=(60, 8))
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vecs)] + [(99, [0.0] * 8)],
                               "vec_id bigint, embedding array<double>")
    got = scoring.nearest_neighbours(scoring.unit_vectors(df, "vec_id", "embedding"), 5, block_rows=16)
    got = {(r.query_id, r.rank): r.neighbour_id for r in got.collect()}
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = unit @ unit.T
    np.fill_diagonal(sims, -np.inf)
    for q in range(60):
        best = np.lexsort((np.arange(60), -sims[q]))[:5]
        assert [got[(q, r + 1)] for r in range(5)] == list(best)
    assert not any(k[0] == 99 for k in got)


def test_vectors_are_sent_to_few_blocks():
    assert scoring.block_count(600_000, 12, 65_536) == 10
    assert [scoring.block_count(n, 12, 65_536) for n in (0, 2048, 5000, 100_000)] == [1, 1, 3, 6]


def test_copies_of_a_vector_are_ranked_by_id(spark):
    rng = np.random.default_rng(3)
    kinds = rng.normal(size=(3, 16))
    df = spark.createDataFrame([(i, [float(x) for x in kinds[i % 3]]) for i in range(300)], "vec_id bigint, embedding array<double>")
    got = scoring.nearest_neighbours(scoring.unit_vectors(df, "vec_id", "embedding"), 4, block_rows=70).collect()
    assert {(r.query_id, r.rank): r.neighbour_id for r in got} == {
        (q, rank + 1): n for q in range(300) for rank, n in enumerate([n for n in range(q % 3, 300, 3) if n != q][:4])}


def test_texts_are_embedded_in_small_portions(spark):
    def sizes(texts):
        return [np.array([len(texts), -1 if t is None else len(t)]) for t in texts]

    table = spark.range(1300).selectExpr("id", "if(id = 7, null, repeat('x', int(id % 5))) AS body").coalesce(1)
    got = {r.id: r.v for r in scoring.embed_column(table, "body", sizes, "v").collect()}
    assert len(got) == 1300 and max(v[0] for v in got.values()) <= 500
    assert got[7][1] == -1 and got[9][1] == 4


def test_running_max_before(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 3), ("a", 3, 9), ("b", 1, 1)], "k string, o int, v int")
    out = windows.running_max_before(df, "v", ["k"], [F.col("o")], "m")
    assert sorted(rows(out, "k", "o", "m")) == [("a", 1, None), ("a", 2, 5), ("a", 3, 5), ("b", 1, None)]


def parses(df):
    """How often the optimised plan of ``df`` parses JSON."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
