"""Trip reports over the raw monthly trip tables: summaries, rankings, time profiles and the
service comparison. Each job reads only the columns it needs (Parquet column pruning), pushes
its time filters into the scan, aggregates with map-side combine and joins the zone lookup
through a size-checked broadcast."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import elapsed, hour_start, month_start, round_half_up
from farebox.operators.aggregates import (band_counts, date_series, histogram, measure_summary, numbered,
                                          pivot_counts, top_k, unpivot_columns)
from farebox.operators.sets import union_common, union_relations
from farebox.operators.statements import run_sql
from farebox.operators.windows import neighbours, rank_rows, running_total
from farebox.session import run_folder
from farebox.sources.tables import read_table

PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}


def trips(spark: SparkSession, folder: str, service: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, f"{service}_trips", columns)


def zone_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_zones", ["locationid", "borough", "zone", "service_zone"])


def in_period(c: str, start: str, end: str):
    """Half-open period on a wall-clock column; literal bounds push down into the scan."""
    return (F.col(c) >= F.lit(start).cast("timestamp_ntz")) & (F.col(c) < F.lit(end).cast("timestamp_ntz"))


# ---------------------------------------------------------------- summaries


def trip_table_summary(spark: SparkSession, folder: str) -> DataFrame:
    measures = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
    return measure_summary(trips(spark, folder, "yellow", measures), measures)


TRIP_TABLE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, count({m}) AS n, min({m}) AS min, max({m}) AS max, sum({m}) AS sum, avg({m}) AS mean "
    f"FROM yellow_trips" for m in ["trip_distance", "fare_amount", "tip_amount", "total_amount"])


def distinct_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    parts = [trips(spark, folder, s).select(F.lit(s).alias("service"), F.col("PULocationID").cast("bigint").alias("pu"),
                                            F.col("DOLocationID").cast("bigint").alias("do"))
             for s in ["yellow", "green", "fhv"]]
    unioned = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return unioned.groupBy("service").agg(F.count_distinct("pu").alias("distinct_pickup_zones"),
                                          F.count_distinct("do").alias("distinct_dropoff_zones"))


DISTINCT_ZONE_COUNTS_SQL = """
SELECT 'yellow' AS service, count(DISTINCT PULocationID) AS distinct_pickup_zones, count(DISTINCT DOLocationID) AS distinct_dropoff_zones FROM yellow_trips
UNION ALL SELECT 'green', count(DISTINCT PULocationID), count(DISTINCT DOLocationID) FROM green_trips
UNION ALL SELECT 'fhv', count(DISTINCT PUlocationID), count(DISTINCT DOlocationID) FROM fhv_trips
"""


def card_payment_share(spark: SparkSession, folder: str) -> DataFrame:
    parts = [trips(spark, folder, s, ["payment_type"]).withColumn("service", F.lit(s)) for s in ["yellow", "green"]]
    counts = parts[0].unionByName(parts[1]).groupBy("service").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("payment_type") == 1).alias("card_trips"))
    share = F.try_divide(F.col("card_trips") * F.lit(100.0), F.col("trips").cast("double"))
    return counts.withColumn("card_share_pct", round_half_up(share, 2))


CARD_PAYMENT_SHARE_SQL = """
SELECT service, count(*) AS trips, count(*) FILTER (WHERE payment_type = 1) AS card_trips,
       round(100.0 * count(*) FILTER (WHERE payment_type = 1) / count(*), 2) AS card_share_pct
FROM (SELECT 'yellow' AS service, payment_type FROM yellow_trips UNION ALL SELECT 'green', payment_type FROM green_trips)
GROUP BY service
"""


def fare_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return histogram(trips(spark, folder, "yellow", ["fare_amount"]), "fare_amount", 0.0, 100.0, 20)


FARE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN fare_amount = 100 THEN 20 ELSE floor(fare_amount / 5) + 1 END AS INT) AS bin,
       (CASE WHEN fare_amount = 100 THEN 20 ELSE floor(fare_amount / 5) + 1 END - 1) * 5.0 AS lower,
       (CASE WHEN fare_amount = 100 THEN 20 ELSE floor(fare_amount / 5) + 1 END) * 5.0 AS upper,
       count(*) AS trips
FROM yellow_trips WHERE fare_amount >= 0 AND fare_amount <= 100 GROUP BY 1, 2, 3
"""


def payment_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "yellow", ["tpep_pickup_datetime", "payment_type"])
    return pivot_counts(t, [month_start("tpep_pickup_datetime").alias("month")], "payment_type", range(7), "pt_",
                        null_name="pt_null")


PAYMENT_TYPE_PIVOT_SQL = "SELECT date_trunc('month', tpep_pickup_datetime) AS month, " + ", ".join(
    f"count(*) FILTER (WHERE payment_type = {i}) AS pt_{i}" for i in range(7)
) + ", count(*) FILTER (WHERE payment_type IS NULL) AS pt_null FROM yellow_trips GROUP BY 1"


REVENUE_COMPONENTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]


def revenue_components_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "yellow", ["PULocationID", "tpep_pickup_datetime", *REVENUE_COMPONENTS])
    sums = t.groupBy("PULocationID", month_start("tpep_pickup_datetime").alias("month")).agg(
        *[F.sum(c).alias(c) for c in REVENUE_COMPONENTS])
    return unpivot_columns(sums, ["PULocationID", "month"], REVENUE_COMPONENTS, "component", "amount")


REVENUE_COMPONENTS_UNPIVOT_SQL = """
WITH s AS (SELECT PULocationID, date_trunc('month', tpep_pickup_datetime) AS month, """ + ", ".join(
    f"sum({c}) AS {c}" for c in REVENUE_COMPONENTS) + """ FROM yellow_trips GROUP BY 1, 2)
""" + " UNION ALL ".join(f"SELECT PULocationID, month, '{c}' AS component, {c} AS amount FROM s" for c in REVENUE_COMPONENTS)


def daily_trips_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "green", ["lpep_pickup_datetime"])
    day = F.to_date("lpep_pickup_datetime")
    counts = (t.where(in_period("lpep_pickup_datetime", "2019-01-01", "2021-01-01"))
               .groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("trips")))
    spine = date_series(spark, "2019-01-01", "2020-12-31")
    return spine.join(counts, "day", "left").select("day", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


DAILY_TRIPS_GAP_FILLED_SQL = """
SELECT CAST(d.day AS DATE) AS day, count(g.lpep_pickup_datetime) AS trips
FROM range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 1 DAY) AS d(day)
LEFT JOIN green_trips g ON CAST(g.lpep_pickup_datetime AS DATE) = CAST(d.day AS DATE)
GROUP BY 1
"""


def daily_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "yellow", ["tpep_pickup_datetime", "trip_distance", "total_amount"])
    return t.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.max("trip_distance").alias("max_distance"),
        F.sum("total_amount").alias("revenue"))


DAILY_TRIP_SUMMARY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, max(trip_distance) AS max_distance,
       sum(total_amount) AS revenue FROM yellow_trips GROUP BY 1
"""


def borough_fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "yellow", ["PULocationID", "VendorID", "fare_amount"])
    z = (zone_names(spark, folder).select(F.col("locationid"), F.col("borough").alias("pu_borough"))
                          .dropDuplicates(["locationid"]))
    joined = t.join(z, t.PULocationID == z.locationid, "left")
    return joined.groupBy("pu_borough", "VendorID").agg(F.count(F.lit(1)).alias("trips"),
                                                        F.avg("fare_amount").alias("avg_fare"))


BOROUGH_FARE_SUMMARY_SQL = """
SELECT z.borough AS pu_borough, t.VendorID, count(*) AS trips, avg(t.fare_amount) AS avg_fare
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.locationid GROUP BY 1, 2
"""


def pickup_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "yellow", ["tpep_pickup_datetime"])
    return t.groupBy(F.hour("tpep_pickup_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


PICKUP_HOUR_PROFILE_SQL = "SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS hour, count(*) AS trips FROM yellow_trips GROUP BY 1"


DISTANCE_BANDS = [("up_to_1", None, 1), ("1_to_3", 1, 3), ("3_to_7", 3, 7), ("7_to_10", 7, 10), ("over_10", 10, None)]


def trip_distance_bands(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "green", ["lpep_pickup_datetime", "lpep_dropoff_datetime", "trip_distance"])
    t = t.where(in_period("lpep_pickup_datetime", "2019-10-01", "2019-11-01")
                & in_period("lpep_dropoff_datetime", "2019-10-01", "2019-11-01"))
    d = F.col("trip_distance")
    bands = {}
    for name, lo, hi in DISTANCE_BANDS:
        rule = F.lit(True)
        if lo is not None:
            rule = rule & (d > F.lit(lo))
        if hi is not None:
            rule = rule & (d <= F.lit(hi))
        bands[name] = rule
    return band_counts(t, bands)


TRIP_DISTANCE_BANDS_SQL = """
WITH t AS (SELECT trip_distance d FROM green_trips
  WHERE lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND lpep_pickup_datetime < TIMESTAMP '2019-11-01'
    AND lpep_dropoff_datetime >= TIMESTAMP '2019-10-01' AND lpep_dropoff_datetime < TIMESTAMP '2019-11-01')
SELECT 'up_to_1' AS band, count(*) FILTER (WHERE d <= 1) AS trips FROM t
UNION ALL SELECT '1_to_3', count(*) FILTER (WHERE d > 1 AND d <= 3) FROM t
UNION ALL SELECT '3_to_7', count(*) FILTER (WHERE d > 3 AND d <= 7) FROM t
UNION ALL SELECT '7_to_10', count(*) FILTER (WHERE d > 7 AND d <= 10) FROM t
UNION ALL SELECT 'over_10', count(*) FILTER (WHERE d > 10) FROM t
"""


def flow_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    runs = read_table(spark, folder, "flow_runs", ["namespace", "flow_id", "state", "start_date"])
    runs = runs.where(in_period("start_date", "2025-03-01", "2025-06-01"))
    per_state = runs.groupBy(F.to_date("start_date").alias("run_date"), "namespace", "flow_id", "state").agg(
        F.count(F.lit(1)).alias("runs"))
    group = Window.partitionBy("run_date", "namespace", "flow_id")
    ok = F.sum(F.when(F.col("state") == "SUCCESS", F.col("runs")).otherwise(0)).over(group)
    rate = F.try_divide(ok * F.lit(100.0), F.sum("runs").over(group).cast("double"))
    return per_state.withColumn("success_rate", round_half_up(rate, 2))


FLOW_RUN_METRICS_SQL = """
WITH r AS (SELECT CAST(start_date AS DATE) AS run_date, namespace, flow_id, state FROM flow_runs
  WHERE start_date >= TIMESTAMP '2025-03-01' AND start_date < TIMESTAMP '2025-06-01'),
g AS (SELECT run_date, namespace, flow_id, round(100.0 * count(*) FILTER (WHERE state = 'SUCCESS') / count(*), 2) AS success_rate
  FROM r GROUP BY 1, 2, 3)
SELECT r.run_date, r.namespace, r.flow_id, r.state, count(*) AS runs, any_value(g.success_rate) AS success_rate
FROM r JOIN g USING (run_date, namespace, flow_id) GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------- rankings and windows


def zone_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "yellow", ["tpep_pickup_datetime", "PULocationID", "total_amount"])
    revenue = t.groupBy(month_start("tpep_pickup_datetime").alias("month"), "PULocationID").agg(
        F.sum("total_amount").alias("revenue"))
    ranked = rank_rows(revenue, ["month"], [F.col("revenue").desc_nulls_last()],
                       [F.col("PULocationID").asc_nulls_last()], top=3)
    return ranked.select("month", "PULocationID", "revenue", "row_num", "rank", "dense_rank")


ZONE_REVENUE_RANK_SQL = """
WITH r AS (SELECT date_trunc('month', tpep_pickup_datetime) AS month, PULocationID, sum(total_amount) AS revenue
  FROM yellow_trips GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, PULocationID ASC NULLS LAST) AS INT) AS row_num,
  CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) AS INT) AS rank,
  CAST(dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) AS INT) AS dense_rank FROM r)
SELECT * FROM k WHERE rank <= 3
"""


def pickup_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Previous and next pickup within each pickup zone.

    A zone can hold a large share of all trips, so rows are windowed per (zone, day) and the
    first and last row of each day borrow their neighbour from the nearest non-empty day of the
    same zone, found from a small per-(zone, day) summary.
    """
    t = trips(spark, folder, "green", ["PULocationID", "lpep_pickup_datetime"])
    ts = "lpep_pickup_datetime"
    t = t.withColumn("__day", F.to_date(ts))
    days = t.groupBy("PULocationID", "__day").agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"))
    w_days = Window.partitionBy("PULocationID").orderBy("__day")
    edges = days.select("PULocationID", "__day",
                        F.lag("__last").over(w_days).alias("__before"),
                        F.lead("__first").over(w_days).alias("__after"))
    within = neighbours(t, ts, ["PULocationID", "__day"], [F.col(ts)], "prev_pickup", "next_pickup")
    joined = within.join(edges, ["PULocationID", "__day"], "inner")
    return joined.select(
        "PULocationID", ts,
        F.coalesce("prev_pickup", "__before").alias("prev_pickup"),
        F.coalesce("next_pickup", "__after").alias("next_pickup"),
    )


PICKUP_NEIGHBOURS_SQL = """
SELECT PULocationID, lpep_pickup_datetime,
       lag(lpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY lpep_pickup_datetime) AS prev_pickup,
       lead(lpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY lpep_pickup_datetime) AS next_pickup
FROM green_trips
"""


def zone_fare_percentile(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "yellow", ["PULocationID", "fare_amount"]).where(F.col("fare_amount").isNotNull())
    return t.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile(F.col("fare_amount"), F.lit(0.5)).alias("p50_fare"),
        F.percentile(F.col("fare_amount"), F.lit(0.9)).alias("p90_fare"),
    )


ZONE_FARE_PERCENTILE_SQL = """
SELECT PULocationID, count(*) AS trips, quantile_cont(fare_amount, 0.5) AS p50_fare, quantile_cont(fare_amount, 0.9) AS p90_fare
FROM yellow_trips WHERE fare_amount IS NOT NULL GROUP BY 1
"""


def daily_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    parts = [trips(spark, folder, s, [PICKUP[s], "total_amount"])
             .select(F.lit(s).alias("service"), F.to_date(PICKUP[s]).alias("pickup_date"), "total_amount")
             for s in ["yellow", "green"]]
    daily = parts[0].unionByName(parts[1]).groupBy("service", "pickup_date").agg(F.sum("total_amount").alias("revenue"))
    return running_total(daily, "revenue", ["service"], [F.col("pickup_date")], "running_revenue")


DAILY_RUNNING_REVENUE_SQL = """
WITH d AS (SELECT service, pickup_date, sum(total_amount) AS revenue FROM (
  SELECT 'yellow' AS service, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, total_amount FROM yellow_trips
  UNION ALL SELECT 'green', CAST(lpep_pickup_datetime AS DATE), total_amount FROM green_trips) GROUP BY 1, 2)
SELECT *, sum(revenue) OVER (PARTITION BY service ORDER BY pickup_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue FROM d
"""


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "yellow", ["PULocationID"]).where(F.col("PULocationID").isNotNull())
    counts = t.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    most = top_k(counts, [F.col("trips").desc(), F.col("PULocationID").asc()], 10).withColumn("direction", F.lit("most"))
    least = top_k(counts, [F.col("trips").asc(), F.col("PULocationID").asc()], 10).withColumn("direction", F.lit("least"))
    both = numbered(most.unionByName(least),
                    [F.when(F.col("direction") == "most", -F.col("trips")).otherwise(F.col("trips")), F.col("PULocationID")],
                    partition_by=["direction"])
    z = zone_names(spark, folder).select("locationid", "zone").dropDuplicates(["locationid"])
    out = both.join(z, both.PULocationID == z.locationid, "left")
    return out.select("direction", F.col("position").cast("int").alias("position"), "PULocationID", "zone", "trips")


TOP_PICKUP_ZONES_SQL = """
WITH c AS (SELECT PULocationID, count(*) AS trips FROM yellow_trips WHERE PULocationID IS NOT NULL GROUP BY 1),
r AS (SELECT 'most' AS direction, CAST(row_number() OVER (ORDER BY trips DESC, PULocationID) AS INT) AS position, * FROM c
  UNION ALL SELECT 'least', CAST(row_number() OVER (ORDER BY trips ASC, PULocationID) AS INT), * FROM c)
SELECT r.direction, r.position, r.PULocationID, z.zone, r.trips FROM r LEFT JOIN taxi_zones z ON r.PULocationID = z.locationid
WHERE r.position <= 10
"""


def longest_trip_days(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "green", ["lpep_pickup_datetime", "lpep_dropoff_datetime", "trip_distance"])
    per_day = t.where(F.col("trip_distance") < 100).groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date")).agg(
        F.max("trip_distance").alias("max_distance"),
        F.max(elapsed("lpep_pickup_datetime", "lpep_dropoff_datetime", "hours")).alias("max_hours"))
    return top_k(per_day, [F.col("max_distance").desc_nulls_last(), F.col("pickup_date").asc()], 5)


LONGEST_TRIP_DAYS_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS max_distance,
       max(epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 3600000000.0 AS max_hours
FROM green_trips WHERE trip_distance < 100 GROUP BY 1 ORDER BY max_distance DESC NULLS LAST, pickup_date LIMIT 5
"""


def top_revenue_zones(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "green", ["lpep_pickup_datetime", "PULocationID", "total_amount"])
    t = t.where(in_period("lpep_pickup_datetime", "2019-10-01", "2019-11-01"))
    z = zone_names(spark, folder).select("locationid", "zone")
    per_zone = t.join(z, t.PULocationID == z.locationid, "inner").groupBy("zone").agg(
        F.sum("total_amount").alias("revenue"))
    return top_k(per_zone, [F.col("revenue").desc_nulls_last(), F.col("zone").asc_nulls_last()], 3)


TOP_REVENUE_ZONES_SQL = """
SELECT z.zone, sum(t.total_amount) AS revenue FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.locationid
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND t.lpep_pickup_datetime < TIMESTAMP '2019-11-01'
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, zone ASC NULLS LAST LIMIT 3
"""


def top_tip_destination(spark: SparkSession, folder: str, origin: int = 161) -> DataFrame:
    t = trips(spark, folder, "green", ["lpep_pickup_datetime", "PULocationID", "DOLocationID", "tip_amount"])
    t = t.where((F.col("PULocationID") == origin) & in_period("lpep_pickup_datetime", "2019-10-01", "2019-11-01"))
    z = (zone_names(spark, folder).select("locationid", F.col("zone").alias("dropoff_zone"))
                          .dropDuplicates(["locationid"]))
    joined = t.join(z, t.DOLocationID == z.locationid, "left")
    best = top_k(joined, [F.col("tip_amount").desc_nulls_last(), F.col("dropoff_zone").asc_nulls_last()], 1)
    return best.select("dropoff_zone", F.col("tip_amount").alias("max_tip"))


TOP_TIP_DESTINATION_SQL = """
SELECT z.zone AS dropoff_zone, t.tip_amount AS max_tip FROM green_trips t LEFT JOIN taxi_zones z ON t.DOLocationID = z.locationid
WHERE t.PULocationID = 161 AND t.lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND t.lpep_pickup_datetime < TIMESTAMP '2019-11-01'
ORDER BY t.tip_amount DESC NULLS LAST, z.zone ASC NULLS LAST LIMIT 1
"""


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder, "green", ["PULocationID", "DOLocationID"])
    z = zone_names(spark, folder).select("locationid", "zone").dropDuplicates(["locationid"])
    pu = z.select(F.col("locationid").alias("pu_id"), F.col("zone").alias("pu_zone"))
    do = z.select(F.col("locationid").alias("do_id"), F.col("zone").alias("do_zone"))
    joined = t.join(pu, t.PULocationID == pu.pu_id, "left").join(do, t.DOLocationID == do.do_id, "left")
    per_route = joined.groupBy(F.concat("pu_zone", F.lit(" / "), "do_zone").alias("route")).agg(
        F.count(F.lit(1)).alias("trips"))
    return top_k(per_route, [F.col("trips").desc(), F.col("route").asc_nulls_last()], 5)


TOP_ROUTES_SQL = """
SELECT p.zone || ' / ' || d.zone AS route, count(*) AS trips FROM green_trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.locationid LEFT JOIN taxi_zones d ON t.DOLocationID = d.locationid
GROUP BY 1 ORDER BY trips DESC, route ASC NULLS LAST LIMIT 5
"""


# ---------------------------------------------------------------- unions and service reports


def common_column_union(spark: SparkSession, folder: str) -> DataFrame:
    frames = {}
    for s in ["green", "yellow"]:
        frames[s] = trips(spark, folder, s).withColumnsRenamed(
            {PICKUP[s]: "pickup_datetime", DROPOFF[s]: "dropoff_datetime"})
    return union_common(frames, "service_type")


COMMON_COLUMN_UNION_SQL = """
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, PULocationID,
       DOLocationID, passenger_count, total_amount, congestion_surcharge, 'green' AS service_type FROM green_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count, total_amount,
       congestion_surcharge, 'yellow' FROM yellow_trips
"""


def union_all_services(spark: SparkSession, folder: str) -> DataFrame:
    return union_relations({f"{s}_trips": trips(spark, folder, s) for s in ["yellow", "green", "fhv"]}, "_source")


UNION_ALL_SERVICES_SQL = """
SELECT 'yellow_trips' AS _source, VendorID, CAST(PULocationID AS DOUBLE) AS PULocationID,
       NULL AS dispatching_base_num, source_file FROM yellow_trips
UNION ALL SELECT 'green_trips', VendorID, CAST(PULocationID AS DOUBLE), NULL, source_file FROM green_trips
UNION ALL SELECT 'fhv_trips', NULL, PUlocationID, dispatching_base_num, source_file FROM fhv_trips
"""

LOCATION_REVENUE_SUMS = {
    "fare_amount": "revenue_monthly_fare", "extra": "revenue_monthly_extra", "mta_tax": "revenue_monthly_mta_tax",
    "tip_amount": "revenue_monthly_tip_amount", "tolls_amount": "revenue_monthly_tolls_amount",
    "improvement_surcharge": "revenue_monthly_improvement_surcharge", "total_amount": "revenue_monthly_total_amount",
    "congestion_surcharge": "revenue_monthly_congestion_surcharge",
}


def monthly_location_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per pickup location id and service over the shared columns, no dedup."""
    cols = ["PULocationID", "passenger_count", "trip_distance", *LOCATION_REVENUE_SUMS]
    parts = [trips(spark, folder, s, [PICKUP[s], *cols]).withColumnRenamed(PICKUP[s], "pickup_datetime")
             .withColumn("service_type", F.lit(s)) for s in ["green", "yellow"]]
    unioned = parts[0].unionByName(parts[1])
    return unioned.groupBy(F.col("PULocationID").alias("revenue_zone"),
                           month_start("pickup_datetime").alias("revenue_month"), "service_type").agg(
        *[F.sum(c).alias(n) for c, n in LOCATION_REVENUE_SUMS.items()],
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"))


def monthly_location_revenue(spark: SparkSession, folder: str, files: int = 4) -> DataFrame:
    """The report written as Parquet with a chosen number of files, then read back."""
    path = f"{run_folder(spark, 'monthly_location_revenue')}/report"
    monthly_location_revenue_report(spark, folder).repartition(files).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


MONTHLY_LOCATION_REVENUE_SQL = """
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup) AS revenue_month, service_type, """ + ", ".join(
    f"sum({c}) AS {n}" for c, n in LOCATION_REVENUE_SUMS.items()) + """,
  avg(passenger_count) AS avg_monthly_passenger_count, avg(trip_distance) AS avg_monthly_trip_distance
FROM (SELECT *, lpep_pickup_datetime AS pickup, 'green' AS service_type FROM green_trips
      UNION ALL BY NAME SELECT *, tpep_pickup_datetime AS pickup, 'yellow' AS service_type FROM yellow_trips)
GROUP BY 1, 2, 3
"""


def hourly_revenue(spark: SparkSession, folder: str, service: str, since: str) -> DataFrame:
    t = trips(spark, folder, service, [PICKUP[service], "PULocationID", "total_amount"])
    t = t.where(F.col(PICKUP[service]) >= F.lit(since).cast("timestamp_ntz"))
    return t.groupBy(hour_start(PICKUP[service]).alias("hour"), F.col("PULocationID").alias("zone")).agg(
        F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records"))


def hourly_zone_revenue(spark: SparkSession, folder: str, since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Each service's hourly revenue written as its own Parquet table; returns both, tagged."""
    root = run_folder(spark, "hourly_zone_revenue")
    out = None
    for s in ["green", "yellow"]:
        hourly_revenue(spark, folder, s, since).write.mode("overwrite").parquet(f"{root}/{s}")
        part = spark.read.parquet(f"{root}/{s}").select(F.lit(s).alias("service"), "hour", "zone", "amount",
                                                        "number_records")
        out = part if out is None else out.unionByName(part)
    return out


HOURLY_ZONE_REVENUE_SQL = """
SELECT 'green' AS service, date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone, sum(total_amount) AS amount,
       count(*) AS number_records FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01' GROUP BY 1, 2, 3
UNION ALL
SELECT 'yellow', date_trunc('hour', tpep_pickup_datetime), PULocationID, sum(total_amount), count(*)
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01' GROUP BY 1, 2, 3
"""


def hourly_service_comparison(spark: SparkSession, folder: str, since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Full outer join of the services' hourly revenue (both sides already aggregated, so the
    join shuffles one row per hour and zone), then zone names by broadcast inner join."""
    g = hourly_revenue(spark, folder, "green", since).withColumnsRenamed(
        {"amount": "green_amount", "number_records": "green_number_records"})
    y = hourly_revenue(spark, folder, "yellow", since).withColumnsRenamed(
        {"amount": "yellow_amount", "number_records": "yellow_number_records"})
    joined = g.join(y, ["hour", "zone"], "full_outer")
    z = zone_names(spark, folder).select("locationid", "borough", F.col("zone").alias("zone_name"))
    out = joined.join(z, joined.zone == z.locationid, "inner")
    return out.select("hour", "zone", "green_amount", "green_number_records", "yellow_amount",
                      "yellow_number_records", "borough", "zone_name")


HOURLY_SERVICE_COMPARISON_SQL = """
WITH g AS (SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone, sum(total_amount) AS amount, count(*) AS n
  FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01' GROUP BY 1, 2),
y AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone, sum(total_amount) AS amount, count(*) AS n
  FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01' GROUP BY 1, 2),
j AS (SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone, g.amount AS green_amount,
  g.n AS green_number_records, y.amount AS yellow_amount, y.n AS yellow_number_records
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT j.*, z.borough, z.zone AS zone_name FROM j JOIN taxi_zones z ON j.zone = z.locationid
"""


def export_copies(report: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write a report as header CSV and as JSON lines below ``root``; both copies read back with its types.

    The report is computed once and stored first: sums of doubles may differ in their last digits
    when they are computed again.
    """
    spark, schema, time = report.sparkSession, report.schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    report.write.mode("overwrite").parquet(f"{root}/report")
    stored = spark.read.schema(schema).parquet(f"{root}/report")
    # Spark writes doubles with their shortest exact form, so they read back unchanged.
    stored.write.mode("overwrite").options(header=True, **time).csv(f"{root}/csv")
    stored.write.mode("overwrite").options(**time).json(f"{root}/json")
    return (spark.read.schema(schema).options(header=True, **time).csv(f"{root}/csv"),
            spark.read.schema(schema).options(**time).json(f"{root}/json"))


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the location report as header CSV and as JSON lines, read both back with the
    declared types, and return the CSV copy after checking the JSON copy holds the same rows."""
    report = monthly_location_revenue_report(spark, folder).select(
        "revenue_zone", "revenue_month", "service_type", "revenue_monthly_total_amount", "avg_monthly_trip_distance")
    csv_copy, json_copy = export_copies(report, run_folder(spark, "report_export"))
    mismatched = csv_copy.exceptAll(json_copy).limit(1).count() + json_copy.exceptAll(csv_copy).limit(1).count()
    if mismatched:
        raise ValueError("the CSV and JSON copies of the report differ")
    return csv_copy


# ---------------------------------------------------------------- daily payment report


def stage_payment_trips(spark: SparkSession, folder: str, start: str, end: str) -> DataFrame:
    """Yellow and green trips in [start, end) with payment names, one row per distinct
    (pickup, dropoff, pickup zone, dropoff zone, fare) with NULLs equal: the smallest
    (taxi_type, payment name) wins."""
    from farebox.operators.windows import deduplicate

    parts = []
    for s in ["yellow", "green"]:
        t = trips(spark, folder, s, [PICKUP[s], DROPOFF[s], "PULocationID", "DOLocationID", "fare_amount", "payment_type"])
        parts.append(t.where(in_period(PICKUP[s], start, end)).select(
            F.lit(s).alias("taxi_type"), F.col(PICKUP[s]).alias("pickup_datetime"),
            F.col(DROPOFF[s]).alias("dropoff_datetime"), F.col("PULocationID").alias("pickup_location_id"),
            F.col("DOLocationID").alias("dropoff_location_id"), "fare_amount", "payment_type"))
    both = parts[0].unionByName(parts[1])
    codes = (read_table(spark, folder, "payment_codes").select(
        F.col("payment_type").alias("__code"), F.col("description").alias("payment_type_name")).dropDuplicates(["__code"]))
    named = both.join(codes, both.payment_type == codes.__code, "left").drop("__code")
    key = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]
    return deduplicate(named, key, [F.col("taxi_type").asc_nulls_last(), F.col("payment_type_name").asc_nulls_last()])


class CheckFailed(AssertionError):
    pass


def daily_payment_report(spark: SparkSession, folder: str, start: str = "2019-01-01", end: str = "2020-01-01") -> DataFrame:
    """Stage, check, report and check again; both tables are replaced on every run."""
    root = run_folder(spark, "daily_payment_report")
    stage_payment_trips(spark, folder, start, end).write.mode("overwrite").parquet(f"{root}/staging")
    staged = spark.read.parquet(f"{root}/staging")
    nulls, rows = staged.agg(F.count_if(F.col("pickup_datetime").isNull()), F.count(F.lit(1))).first()
    if nulls or not rows:
        raise CheckFailed(f"staging checks failed: {nulls} NULL pickups, {rows} rows")
    report = staged.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type",
                            F.col("payment_type_name").alias("payment_type")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("total_fare"),
        F.avg("fare_amount").alias("avg_fare"))
    report.write.mode("overwrite").parquet(f"{root}/report")
    out = spark.read.parquet(f"{root}/report")
    if out.where(F.col("trip_count") < 0).limit(1).count():
        raise CheckFailed("report check failed: negative trip_count")
    return out


DAILY_PAYMENT_REPORT_SQL = """
WITH t AS (
  SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID AS pu, DOLocationID AS do_, fare_amount, payment_type FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, payment_type FROM green_trips),
n AS (SELECT t.*, c.description AS payment_type_name FROM t LEFT JOIN payment_codes c ON t.payment_type = c.payment_type
  WHERE p >= TIMESTAMP '2019-01-01' AND p < TIMESTAMP '2020-01-01'),
r AS (SELECT *, row_number() OVER (PARTITION BY p, d, pu, do_, fare_amount ORDER BY taxi_type NULLS LAST, payment_type_name NULLS LAST) AS rn FROM n)
SELECT CAST(p AS DATE) AS trip_date, taxi_type, payment_type_name AS payment_type, count(*) AS trip_count,
       sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare FROM r WHERE rn = 1 GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- flow maps


ZONE_PAIR_FLOWS = """
WITH trips AS (
  SELECT tpep_pickup_datetime AS pickup, PULocationID, DOLocationID, total_amount FROM {yellow}
  UNION ALL SELECT lpep_pickup_datetime, PULocationID, DOLocationID, total_amount FROM {green}),
pairs AS (
  SELECT CAST(date_trunc('MONTH', pickup) AS DATE) AS month, PULocationID, DOLocationID, count(*) AS trips, sum(total_amount) AS revenue
  FROM trips WHERE (:start IS NULL OR pickup >= :start) AND (:end IS NULL OR pickup < :end)
  GROUP BY ALL)
SELECT month, pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough, sum(trips) AS trips, sum(revenue) AS revenue
FROM pairs
LEFT JOIN {zones} pickup ON PULocationID = pickup.locationid
LEFT JOIN {zones} dropoff ON DOLocationID = dropoff.locationid
GROUP BY ALL
"""
"""Trips are counted by zone pair first, so only those counts meet the lookup."""


def zone_pair_flows(spark: SparkSession, folder: str, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Trips and revenue per month between boroughs, by direction. A zone without a borough counts under NULL.

    ``start`` (included) and ``end`` (not included) bound the pickup time.
    """
    money = ["PULocationID", "DOLocationID", "total_amount"]
    tables = {s: trips(spark, folder, s, [PICKUP[s], *money]) for s in ("yellow", "green")}
    return run_sql(spark, ZONE_PAIR_FLOWS, {**tables, "zones": zone_names(spark, folder)}, start=start, end=end)


ZONE_PAIR_FLOWS_SQL = """
SELECT CAST(date_trunc('month', t.at) AS DATE) AS month, p.borough AS pickup_borough, d.borough AS dropoff_borough,
       count(*) AS trips, sum(t.total_amount) AS revenue
FROM (SELECT tpep_pickup_datetime AS at, PULocationID AS pu, DOLocationID AS dropoff, total_amount FROM yellow_trips
      UNION ALL SELECT lpep_pickup_datetime, PULocationID, DOLocationID, total_amount FROM green_trips) t
LEFT JOIN taxi_zones p ON p.locationid = t.pu LEFT JOIN taxi_zones d ON d.locationid = t.dropoff
GROUP BY 1, 2, 3
"""
