"""Model jobs over the trip fact and the weather dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridewx.operators import models as M
from ridewx.operators import zone_forecast
from ridewx.plans import inputs as I


def weather_demand_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares effects of weather on trips per observed hour of the loaded period."""
    last_hour = I.PERIOD_END - dt.timedelta(hours=1)
    return M.weather_demand_effects(I.fact(spark, tables_dir), I.dim(spark, tables_dir),
                                    I.PERIOD_START, last_hour)


def tip_percentage_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and score the card-trip tip-percentage model."""
    return M.tip_percentage_model(I.one_weather(spark, tables_dir))


def hourly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast trips per local hour; the last two weeks of the period are held out."""
    holdout = I.PERIOD_END - dt.timedelta(days=14)
    return M.hourly_demand_forecast(I.fact_once(spark, tables_dir), I.dim(spark, tables_dir),
                                    I.PERIOD_START, I.PERIOD_END, holdout)


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the last full week of the period per pickup zone and hour from all trips before it."""
    return zone_forecast.zone_demand_forecast(I.trips(spark, tables_dir), I.PERIOD_START, I.PERIOD_END - dt.timedelta(days=7))
