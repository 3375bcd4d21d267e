"""A tip model: predict a yellow trip's tip from its other fields, scored on held-out trips.

Training and scoring are Spark ML jobs (distributed feature assembly,
least-squares fit by aggregation, metric aggregation).  The split is a hash
of each row, so it is the same on every run and needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import duration_seconds
from ..sources import tables

NUMERIC_FEATURES = [
    "fare_amount",
    "trip_distance",
    "tolls_amount",
    "extra",
    "congestion_surcharge",
    "passenger_count",
    "duration_minutes",
    "pickup_hour",
]
CATEGORICAL_FEATURES = ["payment_type", "RatecodeID"]
HELD_OUT_PERCENT = 20


def tip_features(trips: DataFrame) -> DataFrame:
    """Numeric features with nulls as 0, categorical codes with null as 0, and the label."""
    prepared = trips.select(
        F.col("tip_amount").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES[:6]],
        (duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime") / 60.0).alias("duration_minutes"),
        F.hour("tpep_pickup_datetime").cast("double").alias("pickup_hour"),
        *[
            F.when(F.col(c).between(0, 99), F.col(c)).otherwise(0).cast("double").alias(c)
            for c in CATEGORICAL_FEATURES
        ],
        (F.abs(F.xxhash64(*trips.columns)) % 100).alias("_bucket"),
    )
    return prepared


def tip_model_report(trips: DataFrame) -> DataFrame:
    """Fit on ~80% of trips, score the rest; report error next to a mean-tip baseline."""
    data = tip_features(trips)
    train = data.filter(F.col("_bucket") >= HELD_OUT_PERCENT)
    test = data.filter(F.col("_bucket") < HELD_OUT_PERCENT)
    encoded = [f"{c}_onehot" for c in CATEGORICAL_FEATURES]
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=CATEGORICAL_FEATURES, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC_FEATURES + encoded, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    mean_tip = train.agg(F.avg("label")).first()[0] or 0.0
    metrics = scored.agg(
        F.count("*").alias("test_rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.sqrt(F.avg((F.lit(mean_tip) - F.col("label")) ** 2)).alias("baseline_rmse"),
    )
    r2 = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="r2").evaluate(scored)
    train_rows = train.count()
    return metrics.select(
        F.lit("linear_regression").alias("model"),
        F.lit(train_rows).cast("long").alias("train_rows"),
        "test_rows",
        "rmse",
        "mae",
        F.lit(r2).cast("double").alias("r2"),
        "baseline_rmse",
    )


def tip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_model_report(tables.yellow(spark, data_dir))
