"""Hourly ride demand learned from the calendar and the weather, with Spark MLlib.

Training rows are the hours of rides_vs_hourly_weather that have weather:
features are the hour of day and ISO weekday (one-hot) and temperature,
humidity and rain; the label is the ride count.  A Poisson regression with
a log link fits counts that cannot go negative.  The last fifth of the
hours (by time) is held out: the model is fitted on the earlier hours and
predicts the later ones, as a forecast would.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import epoch_micros

HOLDOUT_SHARE = 0.2


def demand_features(hours: DataFrame) -> DataFrame:
    """Hours with weather, their calendar features and the label."""
    return (hours.where(F.col("temp").isNotNull() & F.col("humidity").isNotNull() & F.col("rain").isNotNull())
            .select("ride_hour", F.col("rides").cast("double").alias("rides"),
                    F.hour("ride_hour").alias("hour_of_day"), (F.weekday("ride_hour") + 1).alias("weekday"),
                    "temp", "humidity", "rain"))


def ride_demand_weather_model(hours: DataFrame, holdout_share: float = HOLDOUT_SHARE) -> DataFrame:
    """Fit on the earlier hours, predict all: ride_hour, rides, predicted, split.

    The cut between training and held-out hours is an approximate quantile
    of the hour axis (one scalar brought to the driver).
    """
    data = demand_features(hours).withColumn("_t", epoch_micros("ride_hour"))
    cut = data.select(F.percentile_approx("_t", 1.0 - holdout_share, 10_000)).first()[0]
    data = data.withColumn("split", F.when(F.col("_t") > F.lit(cut), F.lit("test")).otherwise(F.lit("train")))
    encoder = OneHotEncoder(inputCols=["hour_of_day", "weekday"], outputCols=["_hour_vec", "_weekday_vec"],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["_hour_vec", "_weekday_vec", "temp", "humidity", "rain"],
                                outputCol="features")
    glm = GeneralizedLinearRegression(family="poisson", link="log", labelCol="rides", featuresCol="features",
                                      maxIter=50, regParam=0.01)
    model = Pipeline(stages=[encoder, assembler, glm]).fit(data.where(F.col("split") == "train"))
    return model.transform(data).select("ride_hour", "rides", F.col("prediction").alias("predicted"), "split")


def held_out_error(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of the model and of the training mean, per split."""
    train_mean = F.lit(predictions.where(F.col("split") == "train").select(F.avg("rides")).first()[0])
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sqrt(F.avg((F.col("predicted") - F.col("rides")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((train_mean - F.col("rides")) ** 2)).alias("baseline_rmse"),
    )
