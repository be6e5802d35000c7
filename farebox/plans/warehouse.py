"""Trip warehouse: stage green and yellow trips, union, key, enrich and deduplicate, build the
trip fact with zone roles, the zone and vendor dimensions and the monthly zone revenue mart,
then run the data-test suite.

The whole chain is one lazy plan per output. It shuffles once for the deduplication and once
for each aggregate; the zone and payment lookups (fixed, a few hundred rows) are broadcast
after a row-count check. The full build persists every layer and reads it back, so a lost
executor recomputes from the last written layer, not from the raw files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import VENDOR_NAMES, map_codes, minutes_crossed, month_start, surrogate_key
from farebox.operators.joins import enrich_lookup, enrich_roles
from farebox.operators.quality import duplicate_keys, enforce_contract, orphan_rows, status_of
from farebox.operators.sets import union_tagged
from farebox.operators.windows import deduplicate
from farebox.session import run_folder
from farebox.sources.tables import read_table

MONEY = "decimal(18,3)"
MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount"]

STAGED_COLUMNS = ["vendor_id", "service_type", "rate_code_id", "pickup_location_id", "dropoff_location_id",
                  "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance",
                  "trip_type", *MONEY_COLUMNS, "payment_type"]

TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

# Declared columns of the trip fact; the fact is never written when its schema differs.
FACT_CONTRACT = {
    "trip_id": "string", "vendor_id": "int", "service_type": "string", "rate_code_id": "int",
    "pickup_location_id": "int", "pickup_borough": "string", "pickup_zone": "string",
    "dropoff_location_id": "int", "dropoff_borough": "string", "dropoff_zone": "string",
    "pickup_datetime": "timestamp_ntz", "dropoff_datetime": "timestamp_ntz", "store_and_fwd_flag": "string",
    "passenger_count": "int", "trip_distance": MONEY, "trip_type": "int", "trip_duration_minutes": "bigint",
    "fare_amount": MONEY, "extra": MONEY, "mta_tax": MONEY, "tip_amount": MONEY, "tolls_amount": MONEY,
    "ehail_fee": MONEY, "improvement_surcharge": MONEY, "total_amount": MONEY, "payment_type": "int",
    "payment_type_description": "string",
}


# ---------------------------------------------------------------- operators


def stage_trips(raw: DataFrame, prefix: str) -> DataFrame:
    """Rename and type one service's raw trips (``prefix`` 'lpep' green, 'tpep' yellow) and drop
    rows without a vendor. Yellow has no trip type or e-hail fee: they become 1 and 0."""
    has = {c.lower() for c in raw.columns}

    def money(c: str) -> Column:
        return F.col(c).cast(MONEY) if c.lower() in has else F.lit(0).cast(MONEY)

    return raw.where(F.col("VendorID").isNotNull()).select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("RatecodeID").cast("int").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col(f"{prefix}_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(f"{prefix}_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast(MONEY).alias("trip_distance"),
        (F.col("trip_type").cast("int") if "trip_type" in has else F.lit(1)).alias("trip_type"),
        *[money(c).alias(c) for c in MONEY_COLUMNS],
        F.col("payment_type").cast("int").alias("payment_type"),
    )


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """UNION ALL of the staged services with a 'Green' / 'Yellow' tag, in staged column order."""
    return union_tagged({"Green": green, "Yellow": yellow}, "service_type").select(*STAGED_COLUMNS)


def clean_trips(unioned: DataFrame, payments: DataFrame) -> DataFrame:
    """One trip per (vendor, pickup time, pickup zone, service): the earliest dropoff wins, then
    the smallest remaining columns. Deduplicate first (one shuffle), then key and enrich the
    survivors with a broadcast payment lookup."""
    order = [F.col(c).asc_nulls_last() for c in ["dropoff_datetime"] + [c for c in STAGED_COLUMNS
                                                                       if c not in TRIP_KEY and c != "dropoff_datetime"]]
    kept = deduplicate(unioned, TRIP_KEY, order)
    kept = kept.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    enriched = enrich_lookup(kept, payments, "payment_type", "payment_type",
                             {"description": "payment_type_description"},
                             defaults={"payment_type_description": "Unknown"})
    return enriched.select(surrogate_key(TRIP_KEY).alias("trip_id"), *STAGED_COLUMNS, "payment_type_description")


def fact_trips(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Cleaned trips with pickup and dropoff borough and zone (unmatched ids keep the trip with
    NULL names) and the number of minute boundaries crossed."""
    roles = {"pickup_location_id": "pickup_", "dropoff_location_id": "dropoff_"}
    z = zones.select(F.col("locationid").cast("int").alias("locationid"), "borough", "zone")
    joined = enrich_roles(clean, z, "locationid", roles, ["borough", "zone"], how="left")
    joined = joined.withColumn("trip_duration_minutes",
                               minutes_crossed("pickup_datetime", "dropoff_datetime").cast("bigint"))
    return joined.select(*FACT_CONTRACT)


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone ('Unknown Zone' when NULL), pickup month and service: eight exact money
    sums, trip count and the two means. Partial aggregation runs before the shuffle, so a hot
    zone costs one partial row per task."""
    names = {"fare_amount": "fare", "extra": "extra", "mta_tax": "mta_tax", "tip_amount": "tip_amount",
             "tolls_amount": "tolls_amount", "ehail_fee": "ehail_fee",
             "improvement_surcharge": "improvement_surcharge", "total_amount": "total_amount"}
    grouped = fact.groupBy(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(c).cast("decimal(38,3)").alias(f"revenue_monthly_{n}") for c, n in names.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg(F.col("passenger_count").cast("double")).alias("avg_monthly_passenger_count"),
        F.try_divide(F.sum("trip_distance").cast("double"), F.count("trip_distance")).alias("avg_monthly_trip_distance"),
    )
    return grouped


def dim_zones(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("locationid").cast("int").alias("location_id"), "borough", "zone", "service_zone")


def dim_vendors(trips: DataFrame) -> DataFrame:
    """Vendors seen in trips. The vendor is part of the trip key, so staged trips have the fact's vendors."""
    vendors = trips.select("vendor_id").where(F.col("vendor_id").isNotNull()).distinct()
    return vendors.select("vendor_id", map_codes("vendor_id", VENDOR_NAMES).alias("vendor_name"))


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips renamed and typed; rows without a dispatching base are dropped."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num").cast("string").alias("dispatching_base_num"),
        F.col("Affiliated_base_number").cast("string").alias("affiliated_base_number"),
        F.col("PUlocationID").cast("int").alias("pickup_location_id"),
        F.col("DOlocationID").cast("int").alias("dropoff_location_id"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("dropOff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("SR_Flag").cast("int").alias("shared_ride_flag"),
    )


def data_tests(fact: DataFrame, zones_dim: DataFrame, mart: DataFrame) -> DataFrame:
    """The warehouse's data tests, one row per test: failures and PASS / FAIL.

    Row rules on the fact share one scan; each uniqueness test is one grouped count.
    """
    def count_rows(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")

    row_rules = fact.agg(
        F.count_if(F.col("trip_id").isNull()).alias("fact_trip_id_not_null"),
        F.count_if(F.col("vendor_id").isNull()).alias("fact_vendor_id_not_null"),
    ).selectExpr("stack(2, 'fact_trip_id_not_null', fact_trip_id_not_null, "
                 "'fact_vendor_id_not_null', fact_vendor_id_not_null) as (test_name, failures)")
    accepted = fact.select("payment_type").where(
        F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(1, 2, 3, 4, 5)).distinct()
    parts = [
        row_rules,
        count_rows(duplicate_keys(fact.select("trip_id"), ["trip_id"]), "fact_trip_id_unique"),
        count_rows(accepted, "fact_payment_type_accepted"),
        count_rows(orphan_rows(fact.select("pickup_location_id"), "pickup_location_id", zones_dim, "location_id"),
                   "fact_pickup_location_exists"),
        count_rows(orphan_rows(fact.select("dropoff_location_id"), "dropoff_location_id", zones_dim, "location_id"),
                   "fact_dropoff_location_exists"),
        count_rows(duplicate_keys(zones_dim.select("location_id"), ["location_id"]), "dim_zones_location_id_unique"),
        count_rows(duplicate_keys(mart, ["pickup_zone", "revenue_month", "service_type"]), "mart_key_unique"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test_name", F.col("failures").cast("bigint").alias("failures"),
                      status_of(F.col("failures")).alias("status"))


# ---------------------------------------------------------------- jobs over a data folder


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    green = stage_trips(read_table(spark, folder, "green_trips"), "lpep")
    yellow = stage_trips(read_table(spark, folder, "yellow_trips"), "tpep")
    return union_services(green, yellow)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_trips(_staged(spark, folder), read_table(spark, folder, "payment_codes"))
    return fact_trips(clean, read_table(spark, folder, "taxi_zones"))


def stage_taxi_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder)


def clean_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_trips(_staged(spark, folder), read_table(spark, folder, "payment_codes"))


def fact_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact, checked against its contract and written; returns the written table."""
    fact = enforce_contract(_fact(spark, folder), FACT_CONTRACT)
    path = f"{run_folder(spark, 'fact_trips')}/fact_trips"
    fact.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def monthly_zone_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_zone_revenue(_fact(spark, folder))


def dim_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'dim_zones')}/dim_zones"
    dim_zones(read_table(spark, folder, "taxi_zones")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dim_vendors_job(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'dim_vendors')}/dim_vendors"
    dim_vendors(_staged(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage_fhv_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return stage_fhv(read_table(spark, folder, "fhv_trips"))


def warehouse_data_tests_job(spark: SparkSession, folder: str) -> DataFrame:
    fact = fact_trips_job(spark, folder)
    zones = dim_zones(read_table(spark, folder, "taxi_zones"))
    return data_tests(fact, zones, monthly_zone_revenue(fact))


def build_warehouse(spark: SparkSession, folder: str, target: str) -> dict[str, str]:
    """Write every layer under ``target`` and return the table paths. Each layer is read back
    from storage for the next, so lineage never reaches further back than one layer."""
    paths = {name: f"{target}/{name}" for name in
             ["stg_trips", "int_trips", "fct_trips", "dim_zones", "dim_vendors", "fct_monthly_zone_revenue",
              "data_tests"]}
    _staged(spark, folder).write.mode("overwrite").parquet(paths["stg_trips"])
    staged = spark.read.parquet(paths["stg_trips"])
    clean_trips(staged, read_table(spark, folder, "payment_codes")).write.mode("overwrite").parquet(paths["int_trips"])
    clean = spark.read.parquet(paths["int_trips"])
    fact = enforce_contract(fact_trips(clean, read_table(spark, folder, "taxi_zones")), FACT_CONTRACT)
    fact.write.mode("overwrite").parquet(paths["fct_trips"])
    fact = spark.read.parquet(paths["fct_trips"])
    dim_zones(read_table(spark, folder, "taxi_zones")).write.mode("overwrite").parquet(paths["dim_zones"])
    dim_vendors(fact).write.mode("overwrite").parquet(paths["dim_vendors"])
    monthly_zone_revenue(fact).write.mode("overwrite").parquet(paths["fct_monthly_zone_revenue"])
    zones = spark.read.parquet(paths["dim_zones"])
    mart = spark.read.parquet(paths["fct_monthly_zone_revenue"])
    data_tests(fact, zones, mart).write.mode("overwrite").parquet(paths["data_tests"])
    return paths


def trip_warehouse_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole build into a fresh folder and return the written mart."""
    paths = build_warehouse(spark, folder, run_folder(spark, "trip_warehouse"))
    return spark.read.parquet(paths["fct_monthly_zone_revenue"])


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect)

_STAGED_TRIPS_SQL = """
WITH green AS (
  SELECT CAST(VendorID AS INT) AS vendor_id, 'Green' AS service_type, CAST(RatecodeID AS INT) AS rate_code_id,
         CAST(PULocationID AS INT) AS pickup_location_id, CAST(DOLocationID AS INT) AS dropoff_location_id,
         lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag,
         CAST(passenger_count AS INT) AS passenger_count, CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
         CAST(trip_type AS INT) AS trip_type,
         CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(extra AS DECIMAL(18,3)) AS extra,
         CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
         CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee,
         CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
         CAST(total_amount AS DECIMAL(18,3)) AS total_amount, CAST(payment_type AS INT) AS payment_type
  FROM green_trips WHERE VendorID IS NOT NULL),
yellow AS (
  SELECT CAST(VendorID AS INT), 'Yellow', CAST(RatecodeID AS INT), CAST(PULocationID AS INT), CAST(DOLocationID AS INT),
         tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, CAST(passenger_count AS INT),
         CAST(trip_distance AS DECIMAL(18,3)), 1,
         CAST(fare_amount AS DECIMAL(18,3)), CAST(extra AS DECIMAL(18,3)), CAST(mta_tax AS DECIMAL(18,3)),
         CAST(tip_amount AS DECIMAL(18,3)), CAST(tolls_amount AS DECIMAL(18,3)), CAST(0 AS DECIMAL(18,3)),
         CAST(improvement_surcharge AS DECIMAL(18,3)), CAST(total_amount AS DECIMAL(18,3)), CAST(payment_type AS INT)
  FROM yellow_trips WHERE VendorID IS NOT NULL)
SELECT * FROM green UNION ALL SELECT * FROM yellow
"""

# Staged green and yellow trips in one typed schema.
STAGED_TRIPS_SQL = _STAGED_TRIPS_SQL

# Cleaned trips (without the hashed trip_id): earliest dropoff per trip key, payment names.
CLEAN_TRIPS_SQL = f"""
WITH unioned AS ({_STAGED_TRIPS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime NULLS LAST, rate_code_id NULLS LAST, dropoff_location_id NULLS LAST,
             store_and_fwd_flag NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST,
             trip_type NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
             tip_amount NULLS LAST, tolls_amount NULLS LAST, ehail_fee NULLS LAST,
             improvement_surcharge NULLS LAST, total_amount NULLS LAST, payment_type NULLS LAST) AS rn
  FROM unioned)
SELECT r.* EXCLUDE (rn, payment_type), coalesce(r.payment_type, 0) AS payment_type,
       coalesce(p.description, 'Unknown') AS payment_type_description
FROM ranked r LEFT JOIN payment_codes p ON coalesce(r.payment_type, 0) = p.payment_type
WHERE rn = 1
"""

# Trip fact (without trip_id): cleaned trips with both zone roles and minutes crossed.
FACT_TRIPS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT c.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone, dz.borough AS dropoff_borough,
       dz.zone AS dropoff_zone,
       CAST(date_diff('minute', date_trunc('minute', c.pickup_datetime), date_trunc('minute', c.dropoff_datetime)) AS BIGINT)
         AS trip_duration_minutes
FROM clean c
LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.locationid
LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.locationid
"""

# Monthly revenue per pickup zone, month and service.
MONTHLY_ZONE_REVENUE_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL})
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       CAST(sum(fare_amount) AS DECIMAL(38,3)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(38,3)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(38,3)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(38,3)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(38,3)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(38,3)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(38,3)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count,
       CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM fact GROUP BY 1, 2, 3
"""

# Zone dimension.
DIM_ZONES_SQL = "SELECT CAST(locationid AS INT) AS location_id, borough, zone, service_zone FROM taxi_zones"

# Vendor dimension: distinct vendors of the fact with names.
DIM_VENDORS_SQL = f"""
WITH fact AS ({CLEAN_TRIPS_SQL})
SELECT DISTINCT vendor_id, CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
  WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM fact WHERE vendor_id IS NOT NULL
"""

# Staged for-hire trips.
STAGE_FHV_TRIPS_SQL = """
SELECT dispatching_base_num, Affiliated_base_number AS affiliated_base_number,
       CAST(PUlocationID AS INT) AS pickup_location_id, CAST(DOlocationID AS INT) AS dropoff_location_id,
       pickup_datetime, dropOff_datetime AS dropoff_datetime, CAST(SR_Flag AS INT) AS shared_ride_flag
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""
