"""Model scoring jobs: trip duration predictions, the document embedding index and
nearest-neighbour context retrieval."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import wallclock_micros
from farebox.operators.scoring import (chunk_text, distance_times_five, embed_column, hashing_embedder,
                                       nearest_neighbours, predict_batches, unit_vectors)
from farebox.session import run_folder
from farebox.sources.tables import read_table


def trip_duration_predictions(spark: SparkSession, folder: str, model=distance_times_five) -> DataFrame:
    green = read_table(spark, folder, "green_trips",
                       ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"])
    return predict_batches(green, model, "predicted_duration")


TRIP_DURATION_PREDICTIONS_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, trip_distance * 5 AS predicted_duration
FROM green_trips
"""


MODEL_INPUTS = ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"]


def with_duration(trips: DataFrame) -> DataFrame:
    """Trips of a plausible distance and duration, with ``duration_minutes``."""
    minutes = (wallclock_micros("lpep_dropoff_datetime") - wallclock_micros("lpep_pickup_datetime")) / 60e6
    return trips.withColumn("duration_minutes", minutes).where(
        "trip_distance > 0 AND trip_distance < 100 AND duration_minutes > 0 AND duration_minutes < 1440")


def duration_pipeline() -> Pipeline:
    """Boosted trees on the logarithm of the duration, which a few very long trips don't sway."""
    inputs = SQLTransformer(statement="""
        SELECT *, ln(1 + trip_distance) AS log_distance, double(hour(lpep_pickup_datetime)) AS hour,
               double(dayofweek(lpep_pickup_datetime)) AS weekday, double(coalesce(VendorID, -1)) AS vendor,
               double(PULocationID) AS pickup, double(DOLocationID) AS dropoff FROM __THIS__""")
    features = VectorAssembler(inputCols=["log_distance", "hour", "weekday", "vendor", "pickup", "dropoff"], outputCol="features")
    return Pipeline(stages=[inputs, features, GBTRegressor(labelCol="log_duration", predictionCol="log_predicted", maxIter=20, seed=1)])


def trip_duration_model(spark: SparkSession, folder: str, cut: str = "2020-07-01") -> DataFrame:
    """Learn trip durations from green trips before ``cut``, save the model, and predict later trips with it as loaded."""
    trips = with_duration(read_table(spark, folder, "green_trips", [*MODEL_INPUTS, "lpep_dropoff_datetime"]))
    later = F.col("lpep_pickup_datetime") >= F.lit(cut).cast("timestamp_ntz")
    path = f"{run_folder(spark, 'duration_model')}/model"
    duration_pipeline().fit(trips.where(~later).withColumn("log_duration", F.ln("duration_minutes"))).save(path)
    predicted = PipelineModel.load(path).transform(trips.where(later))
    return predicted.select(*MODEL_INPUTS, "duration_minutes", F.exp("log_predicted").alias("predicted_duration"))


def document_embeddings(spark: SparkSession, folder: str, embedder=None, words_per_chunk: int = 200) -> DataFrame:
    """Chunk every document whole and embed each chunk; the index is written and read back."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    chunks = chunk_text(docs, "text", words_per_chunk).select("doc_id", "chunk_index", "chunk_text")
    index = embed_column(chunks, "chunk_text", embedder or hashing_embedder())
    path = f"{run_folder(spark, 'document_embeddings')}/index"
    index.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def context_retrieval(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    vectors = unit_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]), "vec_id", "embedding")
    return nearest_neighbours(vectors, k)


CONTEXT_RETRIEVAL_SQL = """
WITH v AS (SELECT vec_id, embedding, sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * x))) AS norm
  FROM embeddings WHERE embedding IS NOT NULL AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL))),
u AS (SELECT vec_id, list_transform(embedding, lambda x: CAST(x AS DOUBLE) / norm) AS e FROM v WHERE norm > 0),
p AS (SELECT a.vec_id AS query_id, b.vec_id AS neighbour_id, list_dot_product(a.e, b.e) AS score
  FROM u a JOIN u b ON a.vec_id <> b.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, neighbour_id) AS rank FROM p)
SELECT query_id, CAST(rank AS INT) AS rank, neighbour_id, score FROM r WHERE rank <= 5
"""
