"""Data-quality jobs over the trip tables and the warehouse fact: null, key, accepted-value,
relationship and range checks, freshness, schema contracts, profiles, reconciliation,
overlap detection, scalar checks, lookup loads and the anomaly scan.

Row rules over one table run as one fused aggregate. Relationship checks aggregate the trip
side down to distinct ids before the anti join, so the join never sees raw trip rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.quality import (ContractViolation, accepted_value_violations, column_profile, compare_tables,
                                       contract_differences, duplicate_keys, freshness,
                                       not_null_counts, scalar_checks, violation_counts,
                                       write_under_contract)
from farebox.plans.warehouse import FACT_TRIPS_SQL, _fact
from farebox.session import run_folder
from farebox.sources.tables import read_table


REQUIRED_FACT_COLUMNS = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
                         "passenger_count", "payment_type"]


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["trip_id", *REQUIRED_FACT_COLUMNS]
    return not_null_counts(_fact(spark, folder).select(*cols), cols)


# A trip id is a hash and never null.
NOT_NULL_VIOLATIONS_SQL = f"WITH fact AS ({FACT_TRIPS_SQL}) SELECT 'trip_id' AS column_name, 0 AS violations " + " ".join(
    f"UNION ALL SELECT '{c}', count(*) - count({c}) FROM fact" for c in REQUIRED_FACT_COLUMNS)


def duplicate_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    keys = ["VendorID", "tpep_pickup_datetime", "PULocationID"]
    return duplicate_keys(read_table(spark, folder, "yellow_trips", keys), keys)


DUPLICATE_KEY_VIOLATIONS_SQL = """
SELECT VendorID, tpep_pickup_datetime, PULocationID, count(*) AS occurrences FROM yellow_trips
GROUP BY ALL HAVING count(*) > 1
"""


def accepted_value_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    both = read_table(spark, folder, "yellow_trips", ["payment_type"]).unionByName(
        read_table(spark, folder, "green_trips", ["payment_type"]))
    return accepted_value_violations(both, "payment_type", [1, 2, 3, 4, 5])


ACCEPTED_VALUE_VIOLATIONS_SQL = """
SELECT payment_type, count(*) AS rows FROM (SELECT payment_type FROM yellow_trips UNION ALL SELECT payment_type FROM green_trips)
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5) GROUP BY 1
"""


def orphan_zone_references(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids with no zone row, per service and role. Trip rows are first reduced to
    (service, role, id) counts, so only distinct ids meet the lookup."""
    parts = []
    for service in ["yellow", "green"]:
        t = read_table(spark, folder, f"{service}_trips", ["PULocationID", "DOLocationID"])
        ids = t.select(F.explode(F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
            F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
        )).alias("r")).select(F.lit(service).alias("service"), "r.role", "r.location_id")
        parts.append(ids)
    counts = (parts[0].unionByName(parts[1]).where(F.col("location_id").isNotNull())
              .groupBy("service", "role", "location_id").agg(F.count(F.lit(1)).alias("rows")))
    zones = read_table(spark, folder, "taxi_zones", ["locationid"]).distinct()
    return counts.join(zones, counts.location_id == zones.locationid, "left_anti")


ORPHAN_ZONE_REFERENCES_SQL = """
WITH ids AS (
  SELECT 'yellow' AS service, 'pickup' AS role, PULocationID AS location_id FROM yellow_trips
  UNION ALL SELECT 'yellow', 'dropoff', DOLocationID FROM yellow_trips
  UNION ALL SELECT 'green', 'pickup', PULocationID FROM green_trips
  UNION ALL SELECT 'green', 'dropoff', DOLocationID FROM green_trips)
SELECT service, role, location_id, count(*) AS rows FROM ids
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT locationid FROM taxi_zones) GROUP BY 1, 2, 3
"""


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = read_table(spark, folder, "yellow_trips", ["fare_amount", "total_amount", "trip_distance", "passenger_count",
                                                   "tpep_pickup_datetime", "tpep_dropoff_datetime"])
    return violation_counts(t, {
        "fare_non_negative": F.col("fare_amount") >= 0,
        "total_non_negative": F.col("total_amount") >= 0,
        "distance_positive": F.col("trip_distance") > 0,
        "passengers_1_to_6": F.col("passenger_count").between(1, 6),
        "dropoff_after_pickup": F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"),
    })


RANGE_VIOLATIONS_SQL = """
SELECT 'fare_non_negative' AS rule, count(*) FILTER (WHERE fare_amount < 0) AS violations FROM yellow_trips
UNION ALL SELECT 'total_non_negative', count(*) FILTER (WHERE total_amount < 0) FROM yellow_trips
UNION ALL SELECT 'distance_positive', count(*) FILTER (WHERE trip_distance <= 0) FROM yellow_trips
UNION ALL SELECT 'passengers_1_to_6', count(*) FILTER (WHERE passenger_count < 1 OR passenger_count > 6) FROM yellow_trips
UNION ALL SELECT 'dropoff_after_pickup', count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) FROM yellow_trips
"""


FRESHNESS_NOW = datetime(2021, 1, 2, 12, 0, 0)


def source_freshness(spark: SparkSession, folder: str, now: datetime = FRESHNESS_NOW) -> DataFrame:
    sources = {"yellow_trips": "tpep_pickup_datetime", "green_trips": "lpep_pickup_datetime",
               "fhv_trips": "pickup_datetime"}
    out = None
    for table, ts in sources.items():
        part = freshness(read_table(spark, folder, table, [ts]), ts, now).select(
            F.lit(table).alias("source"), "newest", "age_hours", "status")
        out = part if out is None else out.unionByName(part)
    return out


SOURCE_FRESHNESS_SQL = """
WITH n AS (
  SELECT 'yellow_trips' AS source, max(tpep_pickup_datetime) AS newest FROM yellow_trips WHERE tpep_pickup_datetime <= TIMESTAMP '2021-01-02 12:00:00'
  UNION ALL SELECT 'green_trips', max(lpep_pickup_datetime) FROM green_trips WHERE lpep_pickup_datetime <= TIMESTAMP '2021-01-02 12:00:00'
  UNION ALL SELECT 'fhv_trips', max(pickup_datetime) FROM fhv_trips WHERE pickup_datetime <= TIMESTAMP '2021-01-02 12:00:00')
SELECT source, newest, (epoch_us(TIMESTAMP '2021-01-02 12:00:00') - epoch_us(newest)) / 3600000000.0 AS age_hours,
  CASE WHEN (epoch_us(TIMESTAMP '2021-01-02 12:00:00') - epoch_us(newest)) / 3600000000.0 <= 24 THEN 'pass'
       WHEN (epoch_us(TIMESTAMP '2021-01-02 12:00:00') - epoch_us(newest)) / 3600000000.0 <= 48 THEN 'warn' ELSE 'error' END AS status
FROM n
"""

# Declared contract of the keyed trip table. "timestamp" here is a wall-clock time, the type the
# trip files store.
TRIP_CONTRACT = {
    "VendorID": "int", "tpep_pickup_datetime": "timestamp_ntz", "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint", "trip_distance": "double", "PULocationID": "int", "DOLocationID": "int",
    "total_amount": "decimal(18,3)", "trip_id": "string",
}


def fact_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write the yellow table under the declared contract, or list the differences that forbid it."""
    trips = read_table(spark, folder, "yellow_trips")
    differences = contract_differences(spark, trips.schema, TRIP_CONTRACT)
    try:
        write_under_contract(trips, TRIP_CONTRACT, f"{run_folder(spark, 'contract_check')}/trips")
    except ContractViolation:
        return differences
    return differences.limit(0)


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(read_table(spark, folder, "invoices"))


def table_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    a = read_table(spark, folder, "yellow_trips")
    return compare_tables(a, a.distinct(), "PULocationID")


TABLE_RECONCILIATION_SQL = """
WITH a AS (SELECT * FROM yellow_trips), b AS (SELECT DISTINCT * FROM yellow_trips),
ea AS (SELECT * FROM a EXCEPT ALL SELECT * FROM b), eb AS (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
SELECT (SELECT count(*) FROM a) AS rows_a, (SELECT count(*) FROM b) AS rows_b, (SELECT count(*) FROM ea) AS only_in_a,
       (SELECT count(*) FROM eb) AS only_in_b, (SELECT count(DISTINCT PULocationID) FROM a) AS distinct_a,
       (SELECT count(DISTINCT PULocationID) FROM b) AS distinct_b,
       (SELECT count(*) FROM ea) = 0 AND (SELECT count(*) FROM eb) = 0 AS equal
"""


def trip_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that start before the latest earlier dropoff of the same vendor and pickup zone.

    A zone can hold a large share of all trips, so the running maximum is computed per
    (vendor, zone, day); each day starts from the latest dropoff of the group's earlier days,
    taken from a small per-day summary.
    """
    pu, do = "lpep_pickup_datetime", "lpep_dropoff_datetime"
    keys = ["VendorID", "PULocationID"]
    t = read_table(spark, folder, "green_trips", [*keys, pu, do]).withColumn("__day", F.to_date(pu))
    days = t.groupBy(*keys, "__day").agg(F.max(do).alias("__day_max"))
    w_days = Window.partitionBy(*keys).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "__day", F.max("__day_max").over(w_days).alias("__carried"))
    w = Window.partitionBy(*keys, "__day").orderBy(pu, do).rowsBetween(Window.unboundedPreceding, -1)
    within = t.withColumn("__within", F.max(do).over(w))
    on = [within[k].eqNullSafe(carried[k]) for k in keys] + [within["__day"] == carried["__day"]]
    joined = within.join(carried, on, "inner")
    prev = F.greatest(F.col("__within"), F.col("__carried"))
    return joined.select(*[within[k] for k in keys], within[pu], within[do], prev.alias("prev_dropoff")).where(
        F.col(pu) < F.col("prev_dropoff"))


TRIP_OVERLAP_CHECK_SQL = """
WITH o AS (SELECT VendorID, PULocationID, lpep_pickup_datetime, lpep_dropoff_datetime,
  max(lpep_dropoff_datetime) OVER (PARTITION BY VendorID, PULocationID ORDER BY lpep_pickup_datetime, lpep_dropoff_datetime
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_dropoff FROM green_trips)
SELECT * FROM o WHERE lpep_pickup_datetime < prev_dropoff
"""


def row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    yellow = read_table(spark, folder, "yellow_trips", ["VendorID"])
    green = read_table(spark, folder, "green_trips", ["trip_distance"])
    return scalar_checks(spark, [
        ("has_rows", F.coalesce(F.max(F.lit(1)), F.lit(0)), yellow, 1),
        ("no_negative_green_distance", F.count_if(F.col("trip_distance") < 0), green, 0),
    ])


ROW_COUNT_CHECK_SQL = """
SELECT 'has_rows' AS check_name, CAST(CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS BIGINT) AS value, CAST(1 AS BIGINT) AS expected,
       count(*) > 0 AS passed FROM yellow_trips
UNION ALL SELECT 'no_negative_green_distance', count(*) FILTER (WHERE trip_distance < 0), 0,
       count(*) FILTER (WHERE trip_distance < 0) = 0 FROM green_trips
"""


def lookup_seed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the zone and payment lookups as typed tables, then check each key is non-NULL and
    unique on the written copy."""
    root = run_folder(spark, "lookups")
    seeds = {
        "zones": (read_table(spark, folder, "taxi_zones").select(
            F.col("locationid").cast("int"), F.col("borough").cast("string"), F.col("zone").cast("string"),
            F.col("service_zone").cast("string")), "locationid"),
        "payment_types": (read_table(spark, folder, "payment_codes").select(
            F.col("payment_type").cast("int"), F.col("description").cast("string")), "payment_type"),
    }
    out = None
    for name, (df, key) in seeds.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        loaded = spark.read.parquet(f"{root}/{name}")
        per_key = loaded.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        summary = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            (F.coalesce(F.max("n"), F.lit(1)) <= 1).alias("unique"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
        ).select(F.lit(name).alias("table_name"), "rows",
                 (F.col("unique") & (F.col("null_keys") == 0)).alias("key_ok"))
        out = summary if out is None else out.unionByName(summary)
    return out


LOOKUP_SEED_LOAD_SQL = """
SELECT 'zones' AS table_name, count(*) AS rows, count(locationid) = count(*) AND count(DISTINCT locationid) = count(*) AS key_ok FROM taxi_zones
UNION ALL SELECT 'payment_types', count(*), count(payment_type) = count(*) AND count(DISTINCT payment_type) = count(*) FROM payment_codes
"""


# ---------------------------------------------------------------- anomaly scan


def trips_with_zone(spark: SparkSession, folder: str) -> DataFrame:
    t = read_table(spark, folder, "yellow_trips")
    z = (read_table(spark, folder, "taxi_zones").select(
        F.col("locationid").alias("__loc"), F.col("borough").alias("pu_borough"), F.col("zone").alias("pu_zone"),
        F.col("service_zone").alias("pu_service_zone")).dropDuplicates(["__loc"]))
    return t.join(z, t.PULocationID == z.__loc, "left").drop("__loc")


ANOMALY_FLAGS = ["suspicious", "short", "long", "invalid_location"]


def anomaly_rules() -> dict:
    """Fare under 3, distance under 0.5 or over 40 miles, missing or zero pickup zone."""
    return {
        "suspicious": F.col("fare_amount") < 3,
        "short": F.col("trip_distance") < 0.5,
        "long": F.col("trip_distance") > 40,
        "invalid_location": F.col("PULocationID").isNull() | (F.col("PULocationID") == 0),
    }

CURATED_COLUMNS = ["VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance",
                   "fare_amount", "total_amount", "pu_borough", "pu_zone"]


def flag_anomalies(df: DataFrame) -> DataFrame:
    """One boolean per anomaly rule; a NULL comparison gives false. Flags may overlap."""
    return df.withColumns({name: F.coalesce(rule, F.lit(False)) for name, rule in anomaly_rules().items()})


def curate(df: DataFrame) -> DataFrame:
    """Positive distance, fare above 3 and a known pickup borough."""
    return df.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 3) & F.col("pu_borough").isNotNull())


def curated_trips(spark: SparkSession, folder: str) -> DataFrame:
    return curate(trips_with_zone(spark, folder)).select(*CURATED_COLUMNS)


CURATED_TRIPS_SQL = """
SELECT t.VendorID, t.tpep_pickup_datetime, t.PULocationID, t.DOLocationID, t.trip_distance, t.fare_amount, t.total_amount,
       z.borough AS pu_borough, z.zone AS pu_zone
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.locationid
WHERE t.trip_distance > 0 AND t.fare_amount > 3 AND z.borough IS NOT NULL
"""


def trip_anomaly_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One run of the anomaly flow: persist the zone-enriched trips once, then derive every
    anomaly table, the borough and hour aggregates and the curated table from that copy."""
    root = run_folder(spark, "trip_anomaly_scan")
    flagged = flag_anomalies(trips_with_zone(spark, folder))
    flagged.write.mode("overwrite").parquet(f"{root}/trips_with_zone")
    base = spark.read.parquet(f"{root}/trips_with_zone")
    for name in ANOMALY_FLAGS:
        base.where(F.col(name)).drop(*ANOMALY_FLAGS).write.mode("overwrite").parquet(f"{root}/{name}_trips")
    base.groupBy("pu_borough").agg(F.count(F.lit(1)).alias("trips")).write.mode("overwrite").parquet(
        f"{root}/trips_per_borough")
    base.groupBy("pu_borough").agg(F.avg("fare_amount").alias("avg_fare")).write.mode("overwrite").parquet(
        f"{root}/avg_fare_per_borough")
    base.groupBy(F.hour("tpep_pickup_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("trips")).write.mode(
        "overwrite").parquet(f"{root}/trips_per_hour")
    curate(base).select(*CURATED_COLUMNS).write.mode("overwrite").parquet(f"{root}/curated_trips")
    return base.select("PULocationID", "fare_amount", "trip_distance", "pu_borough", *ANOMALY_FLAGS)


TRIP_ANOMALY_SCAN_SQL = """
SELECT t.PULocationID, t.fare_amount, t.trip_distance, z.borough AS pu_borough,
       coalesce(t.fare_amount < 3, false) AS suspicious, coalesce(t.trip_distance < 0.5, false) AS short,
       coalesce(t.trip_distance > 40, false) AS long, coalesce(t.PULocationID IS NULL OR t.PULocationID = 0, false) AS invalid_location
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.locationid
"""
