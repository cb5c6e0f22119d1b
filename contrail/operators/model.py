"""Predicting whether a flight will be on time, from what is known before it leaves.

Features: carrier, origin and destination (indexed, then one-hot encoded,
with unseen codes mapped to their own bucket), month, day of week, scheduled
departure hour and distance. The label is the inclusive on-time flag, on
flights whose delays are known. A Spark ML pipeline fits a logistic
regression whose gradient is summed across partitions, so training scales
with the cluster; scoring is a per-row projection.

Rows are split into training and held-out sets by a hash of the row's
content, so the split is stable across runs and needs no driver-side sample.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.fields import parse_int
from contrail.operators.ontime import counted_flights
from contrail.session import scratch_path

CATEGORICAL = ("c_carrier", "c_origin", "c_dest")
NUMERIC = ("x_month", "x_day_of_week", "x_dep_hour", "x_distance")


def _category(c: str) -> F.Column:
    # Spark ML names one-hot slots after the values, and a name may not be empty: prefix every value.
    return F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("null"))


def model_rows(flights: DataFrame) -> DataFrame:
    """Counted flights as (features..., label, held_out)."""
    crs = parse_int("CRSDepTime")
    rows = counted_flights(flights).select(
        _category("UniqueCarrier").alias("c_carrier"),
        _category("Origin").alias("c_origin"),
        _category("Dest").alias("c_dest"),
        F.coalesce(parse_int("Month"), F.lit(0)).cast("double").alias("x_month"),
        F.coalesce(parse_int("DayOfWeek"), F.lit(0)).cast("double").alias("x_day_of_week"),
        F.coalesce(F.floor(crs / 100) % 24, F.lit(0)).cast("double").alias("x_dep_hour"),
        F.coalesce(parse_int("Distance"), F.lit(0)).cast("double").alias("x_distance"),
        F.col("on_time").cast("double").alias("label"),
        F.col("UniqueCarrier"),
        F.col("Origin"),
        F.col("Dest"),
        F.col("FlightNum"),
        F.col("Year"),
        F.col("Month"),
        F.col("DayofMonth"),
        F.col("ingested_at"),
    )
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(10))
    return rows.withColumn("held_out", bucket == 0)


def on_time_pipeline(max_iter: int = 25, reg: float = 0.01) -> Pipeline:
    # One indexer for all columns counts their values in one pass.
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit_on_time_model(flights: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training rows; returns the model and the prepared rows (training and held out).

    Fitting and scoring go over the rows several times, so they are typed once
    and kept under the shared scratch folder.
    """
    prepared = model_rows(flights)
    path = scratch_path(flights.sparkSession, "model-rows")
    prepared.write.parquet(path)
    rows = flights.sparkSession.read.schema(prepared.schema).parquet(path)
    model = on_time_pipeline().fit(rows.where(~F.col("held_out")))
    return model, rows


def score_flights(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Per flight: identity columns, the observed flag and the predicted on-time probability."""
    scored = model.transform(rows)
    return scored.select(
        F.col("UniqueCarrier").alias("carrier"),
        "FlightNum",
        "Year",
        "Month",
        "DayofMonth",
        F.col("Origin").alias("origin"),
        F.col("Dest").alias("dest"),
        F.col("label").cast("int").alias("on_time"),
        vector_to_array("probability")[1].alias("p_on_time"),
        F.col("prediction").cast("int").alias("predicted_on_time"),
        "held_out",
    )


def held_out_quality(scored: DataFrame) -> dict:
    """Accuracy, the majority-class rate and area under ROC on the held-out rows."""
    held = scored.where(F.col("held_out"))
    stats = held.agg(
        F.avg((F.col("on_time") == F.col("predicted_on_time")).cast("double")).alias("accuracy"),
        F.avg(F.col("on_time").cast("double")).alias("on_time_rate"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_on_time", labelCol="on_time").evaluate(
        held.withColumn("on_time", F.col("on_time").cast("double"))
    )
    majority = max(stats.on_time_rate, 1 - stats.on_time_rate)
    return {"accuracy": stats.accuracy, "majority_rate": majority, "auc": auc, "n_held_out": stats.n}


def on_time_likelihood(flights: DataFrame) -> DataFrame:
    model, rows = fit_on_time_model(flights)
    return score_flights(model, rows)
