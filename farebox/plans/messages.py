"""Batch jobs over the message log table: delimited ride decoding, versioned ride records and
the longest dropoff streak per route. The same decoders run inside the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import wallclock_micros
from farebox.operators.aggregates import top_k
from farebox.operators.messages import decode_delimited, decode_rides, encode_delimited, encode_rides, evolve_ride_versions
from farebox.operators.windows import streaks
from farebox.session import run_folder
from farebox.sources.tables import read_table


def topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, "ride_messages").where(F.col("topic") == name)


def delimited_ride_decode(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decode_delimited(topic(spark, folder, "rides_csv"))
    return decoded.select("partition", "offset", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
                          "trip_distance", "payment_type", "total_amount", encode_delimited().alias("encoded"))


def ride_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    decoded = evolve_ride_versions(topic(spark, folder, "rides_versioned"))
    return decoded.select("partition", "offset", "schema_id", "vendor_id", "passenger_count", "trip_distance",
                          "pu_location_id", "compatible")


def longest_session_route(spark: SparkSession, folder: str, gap_seconds: int = 300) -> DataFrame:
    """The (pickup, dropoff) zone pair with the longest streak of dropoffs at most ``gap_seconds`` apart."""
    green = read_table(spark, folder, "green_trips", ["PULocationID", "DOLocationID", "lpep_dropoff_datetime"])
    sessions = streaks(green, "lpep_dropoff_datetime", ["PULocationID", "DOLocationID"], gap_seconds).withColumnRenamed("events", "trips")
    best = top_k(sessions, [F.col("trips").desc(), F.col("session_start").asc(), F.col("PULocationID").asc_nulls_last(),
                            F.col("DOLocationID").asc_nulls_last()], 1)
    return best.select("PULocationID", "DOLocationID", "session_start", "session_end", "trips")


LONGEST_SESSION_ROUTE_SQL = """
WITH t AS (SELECT PULocationID, DOLocationID, lpep_dropoff_datetime AS ts FROM green_trips WHERE lpep_dropoff_datetime IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000000 THEN 1 ELSE 0 END AS brk
  FROM t WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT PULocationID, DOLocationID, min(ts) AS session_start, max(ts) AS session_end, count(*) AS trips FROM s
GROUP BY PULocationID, DOLocationID, sid
ORDER BY trips DESC, session_start, PULocationID NULLS LAST, DOLocationID NULLS LAST LIMIT 1
"""


def publish_rides(trips: DataFrame, path: str, topic: str = "rides") -> DataFrame:
    """Append trips as keyed ride messages to a message folder, and return what now lies there."""
    messages = encode_rides(trips).select(F.lit(topic).alias("topic"), F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))
    messages.write.mode("append").parquet(path)
    return trips.sparkSession.read.parquet(path)


def ride_message_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all yellow trips and decode the published messages as a consumer would."""
    trips = read_table(spark, folder, "yellow_trips", ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "tpep_pickup_datetime"])
    trips = trips.withColumn("pickup_datetime", F.floor(wallclock_micros("tpep_pickup_datetime") / 1000))
    decoded = decode_rides(publish_rides(trips, f"{run_folder(spark, 'published_rides')}/rides"))
    return decoded.select("topic", "msg_key", "msg_value", "PULocationID", "DOLocationID", "trip_distance", "total_amount",
                          F.unix_millis("pickup_datetime").alias("tpep_pickup_datetime"))


RIDE_MESSAGE_PUBLISH_SQL = """
SELECT 'rides' AS topic, CAST(PULocationID AS VARCHAR) AS msg_key, PULocationID, DOLocationID,
       CASE WHEN isfinite(trip_distance) THEN trip_distance END AS trip_distance,
       CASE WHEN isfinite(total_amount) THEN total_amount END AS total_amount,
       epoch_ms(tpep_pickup_datetime) AS tpep_pickup_datetime
FROM yellow_trips
"""
