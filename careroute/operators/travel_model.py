"""A learned travel-time model for legs, trained on stored route answers with Spark ML.

Features come from the leg alone: its four coordinates, the great-circle length and the
region of the councillor account at the leg's end.  The label is the travel time of the
leg's latest usable answer.  A linear model of log travel time on log great-circle length,
the coordinate offsets and a one-hot region is solved with the normal equations: one
distributed pass over the legs, however many there are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.functions.geo import haversine_m
from careroute.operators.analytics import councillor_point_regions
from careroute.operators.routing import LEG, latest_usable_per_leg

NUMERIC_FEATURES = ("log_gc", "dlat", "dlng", "from_lat", "from_lng", "to_lat", "to_lng")


def end_regions(councillors: DataFrame, accounts: DataFrame) -> DataFrame:
    """One region key per councillor point (the smallest, where several share a point)."""
    return councillor_point_regions(councillors, accounts).groupBy("lat", "lng").agg(F.min("region_key").alias("region_key"))


def leg_features(legs: DataFrame, regions: DataFrame) -> DataFrame:
    """Add geometry features and the end point's region key (``'?'`` when none) to legs."""
    r = regions.select(F.col("lat").alias("_rl"), F.col("lng").alias("_rg"), "region_key")
    j = legs.join(r, (legs["to_lat"] == r["_rl"]) & (legs["to_lng"] == r["_rg"]), "left").drop("_rl", "_rg")
    gc = haversine_m(*[F.col(c) for c in LEG])
    return j.select(
        "*",
        gc.alias("gc_m"),
        F.log1p(gc).alias("log_gc"),
        (F.col("to_lat") - F.col("from_lat")).alias("dlat"),
        (F.col("to_lng") - F.col("from_lng")).alias("dlng"),
    ).withColumn("region_feature", F.coalesce(F.col("region_key"), F.lit("?")))


def labelled_legs(route_responses: DataFrame) -> DataFrame:
    """Each leg with its latest usable answer: ``travel_time_s`` and labelling ``response_id``."""
    return latest_usable_per_leg(route_responses).select(*LEG, "travel_time_s", "response_id")


def pipeline(reg_param: float = 0.0) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="region_feature", outputCol="region_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["region_idx"], outputCols=["region_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "region_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="log_time", solver="normal", regParam=reg_param),
        ]
    )


def fit(train: DataFrame) -> PipelineModel:
    """Fit on featured legs with ``travel_time_s``."""
    rows = train.where(F.col("travel_time_s").isNotNull() & F.col("gc_m").isNotNull())
    return pipeline().fit(rows.withColumn("log_time", F.log1p(F.col("travel_time_s").cast("double"))))


def predict(model: PipelineModel, legs: DataFrame) -> DataFrame:
    """``legs`` (featured) with ``predicted_travel_time_s`` (positive)."""
    scored = model.transform(legs.where(F.col("gc_m").isNotNull()))
    return scored.withColumn("predicted_travel_time_s", F.greatest(F.expm1(F.col("prediction")), F.lit(1.0)))


def split_by_label(featured: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legs labelled by an even response id train; odd ones are held out."""
    even = F.pmod(F.col("response_id"), F.lit(2)) == 0
    return featured.where(even), featured.where(~even)


def median_relative_error(predicted: DataFrame) -> DataFrame:
    """Median of |predicted - label| / label over rows with a positive label.

    Tasks pass on bounded summaries, so the median's rank may be off by 1 in 10,000."""
    rel = F.abs(F.col("predicted_travel_time_s") - F.col("travel_time_s")) / F.col("travel_time_s")
    return predicted.where(F.col("travel_time_s") > 0).agg(
        F.percentile_approx(rel, 0.5, 10_000).alias("median_relative_error"), F.count(F.lit(1)).alias("legs")
    )


def train_and_hold_out(route_responses: DataFrame, councillors: DataFrame, accounts: DataFrame, model_path: str | None = None):
    """Fit on even-labelled legs, save the model, and score the odd-labelled ones.

    Returns (held-out predictions, median relative error frame)."""
    featured = leg_features(labelled_legs(route_responses), end_regions(councillors, accounts))
    train, held = split_by_label(featured)
    model = fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = predict(model, held)
    return scored, median_relative_error(scored)
