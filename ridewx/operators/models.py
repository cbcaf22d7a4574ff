"""Regression over trips and weather: least-squares effects, a tip model, a demand forecast."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewx.functions.timecols import ntz_literal
from ridewx.operators.analyses import hour_spine, hourly_demand_with_weather, trips_per_hour
from ridewx.operators.joins import spread_partitions


def least_squares(df: DataFrame, response: str, predictors: Sequence[str]) -> tuple[np.ndarray, int]:
    """Ordinary least-squares coefficients of ``response`` on ``predictors`` (first is usually 1).

    The normal equations' sums X'X and X'y are one distributed aggregation,
    so only a p-by-p system reaches the driver, whatever the row count.
    """
    p = len(predictors)
    sums = []
    for i in range(p):
        for j in range(i, p):
            sums.append(F.sum(F.col(predictors[i]) * F.col(predictors[j])).alias(f"xx_{i}_{j}"))
        sums.append(F.sum(F.col(predictors[i]) * F.col(response)).alias(f"xy_{i}"))
    row = df.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    return beta, int(row["n"])


# Terms of the hourly demand regression, in output order.
DEMAND_TERMS = ("intercept", "rainy", "stormy", "cloudy", "temperature", "wind_speed")


def weather_demand_effects(fact: DataFrame, dim: DataFrame, start: dt.datetime,
                           last_hour: dt.datetime) -> DataFrame:
    """OLS of trips per observed hour on rain, storms, clouds, temperature and wind."""
    hours = hourly_demand_with_weather(fact, dim).where(
        F.col("hour_start").between(ntz_literal(start), ntz_literal(last_hour))
        & F.col("temperature").isNotNull() & F.col("wind_speed").isNotNull())
    cat = F.col("weather_category")
    design = hours.select(
        F.col("hour_trips").cast("double").alias("y"),
        F.lit(1.0).alias("intercept"),
        F.when(cat == "Pluvieux", 1.0).otherwise(0.0).alias("rainy"),
        F.when(cat == "Orageux", 1.0).otherwise(0.0).alias("stormy"),
        F.when(cat == "Nuageux", 1.0).otherwise(0.0).alias("cloudy"),
        F.col("temperature"), F.col("wind_speed"))
    beta, n = least_squares(design, "y", DEMAND_TERMS)
    rows = [(term, float(b), n) for term, b in zip(DEMAND_TERMS, beta)]
    return fact.sparkSession.createDataFrame(rows, "term string, coefficient double, hours bigint")


def regression_metrics(scored: DataFrame, label: str, predictions: dict[str, Column], split: str,
                       ) -> list[tuple]:
    """RMSE, MAE and R^2 of several prediction columns in one pass over ``scored``."""
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop(label).alias("var")]
    for name, pred in predictions.items():
        err = F.col(label) - pred
        aggs += [F.avg(err * err).alias(f"{name}_mse"), F.avg(F.abs(err)).alias(f"{name}_mae")]
    row = scored.agg(*aggs).first()
    out = []
    for name in predictions:
        n = int(row["n"])
        if n == 0:
            out.append((name, split, 0, None, None, None))
            continue
        mse, var = row[f"{name}_mse"], row["var"]
        r2 = None if not var else 1.0 - mse / var
        out.append((name, split, n, float(mse) ** 0.5, float(row[f"{name}_mae"]), r2))
    return out


def fill_with_medians(data: DataFrame, train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls by the training rows' approximate median, or by 0 where no row has a value."""
    medians = train.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in columns]).first()
    return data.withColumns({c: F.coalesce(c, F.lit(float(medians[c] or 0.0))) for c in columns})


_METRICS_SCHEMA = "model string, split string, rows bigint, rmse double, mae double, r2 double"


def tip_percentage_model(one_weather: DataFrame, card_code: int = 1, test_fraction: float = 0.2,
                         seed: int = 7, reg_param: float = 0.3) -> DataFrame:
    """Fit a tip-percentage model for card trips and score it on held-out trips.

    Features: distance and duration on a log scale, temperature and wind, and one-hot
    pickup hour, weekday, pickup zone and weather category; nulls become training medians. The Huber loss
    keeps a few extreme tips from dominating the fit. Trips equal in every feature fall on
    the same side of the split. Returns RMSE, MAE and R^2 on the training and held-out trips for the
    model and for constant predictions of the training mean and median. Without training trips, all
    metrics are null.
    """
    cats = ["pickup_hour_of_day", "pickup_weekday", "pulocationid", "weather_category"]
    nums = ["trip_distance", "duration_minutes", "temperature", "wind_speed"]
    values = {c: F.col(c).cast("double") for c in nums}
    values |= {c: F.log1p(F.greatest(values[c], F.lit(0.0))) for c in nums[:2]}
    data = (one_weather.where((F.col("payment_type") == card_code) & F.col("tip_percentage").isNotNull())
            .select(F.col("tip_percentage").alias("label"),
                    *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in cats],
                    *[v.alias(c) for c, v in values.items()]))
    # The training set is read by several passes (indexing, medians, fitting,
    # scoring); a reliable checkpoint computes the join once and cuts lineage.
    data = spread_partitions(data).checkpoint(eager=True)
    held_out = F.pmod(F.xxhash64(*cats, *nums, F.lit(seed)), F.lit(10_000)) < int(test_fraction * 10_000)
    data = fill_with_medians(data.withColumn("held_out", held_out), data.where(~held_out), nums)
    train = data.where(~F.col("held_out"))
    mean, median = train.agg(F.avg("label"), F.percentile_approx("label", 0.5)).first()
    names = ("linear_regression", "training_mean", "training_median")
    if mean is None:
        rows = [(name, split, 0, None, None, None) for split in ("train", "test") for name in names]
        return one_weather.sparkSession.createDataFrame(rows, _METRICS_SCHEMA)
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + nums, outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, loss="huber")]
    scored = Pipeline(stages=stages).fit(train).transform(data)
    predictions = dict(zip(names, (F.col("prediction"), F.lit(float(mean)), F.lit(float(median)))))
    rows = []
    for split, part in (("train", ~F.col("held_out")), ("test", F.col("held_out"))):
        rows += regression_metrics(scored.where(part), "label", predictions, split)
    return one_weather.sparkSession.createDataFrame(rows, _METRICS_SCHEMA)


def hourly_demand_forecast(fact: DataFrame, dim: DataFrame, start: dt.datetime, end: dt.datetime,
                           holdout_from: dt.datetime, reg_param: float = 0.1) -> DataFrame:
    """Forecast trips for every local hour of [start, end) from hour of day, weekday and weather.

    Trained on hours before ``holdout_from``. Hours without weather are forecast from their hour
    and weekday, with median weather. Returns ``hour_start, split, trips, forecast_trips``.
    """
    hours = (hour_spine(fact.sparkSession, start, end).join(trips_per_hour(fact), "hour_start", "left")
             .join(dim, "hour_start", "left"))
    nums = ["temperature", "wind_speed", "humidity"]
    data = hours.select(
        "hour_start", F.coalesce("hour_trips", F.lit(0)).cast("double").alias("label"),
        F.concat_ws("-", F.dayofweek("hour_start").cast("string"), F.hour("hour_start").cast("string")).alias("slot"),
        F.coalesce("weather_category", F.lit("none")).alias("weather_category"),
        *[F.col(c).cast("double").alias(c) for c in nums],
        F.when(F.col("hour_start") < ntz_literal(holdout_from), "train").otherwise("test").alias("split")).checkpoint(eager=True)
    data = fill_with_medians(data, data.where("split = 'train'"), nums)
    stages = [StringIndexer(inputCols=["slot", "weather_category"], outputCols=["slot_ix", "cat_ix"],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=["slot_ix", "cat_ix"], outputCols=["slot_oh", "cat_oh"], handleInvalid="keep"),
              VectorAssembler(inputCols=["slot_oh", "cat_oh", *nums], outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param)]
    scored = Pipeline(stages=stages).fit(data.where("split = 'train'")).transform(data)
    return scored.select("hour_start", "split", F.col("label").cast("bigint").alias("trips"),
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_trips"))
