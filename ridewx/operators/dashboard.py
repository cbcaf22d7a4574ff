"""Tables behind the demand and tipping dashboards. Each trip counts once in all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewx.functions.timecols import hour_floor_ntz, month_start_ntz

CUBE_DIMENSIONS = ("pickup_month", "borough", "weather_category", "payment_label")


def demand_by_borough_and_hour(one_weather: DataFrame) -> DataFrame:
    """Trips per pickup borough and local hour, with the weather that all boroughs share."""
    return (one_weather.groupBy("borough", hour_floor_ntz("tpep_pickup_datetime").alias("pickup_hour"), "weather_category")
            .agg(F.count(F.lit(1)).alias("trips")).select("borough", "pickup_hour", "weather_category", "trips"))


def card_tips_by_weather_and_distance(one_weather: DataFrame, card_code: int = 1) -> DataFrame:
    """Card trips and the mean of their tip percentages per weather category and distance band."""
    return (one_weather.where(F.col("payment_type") == card_code).groupBy("weather_category", "distance_band")
            .agg(F.count(F.lit(1)).alias("card_trips"), F.avg("tip_percentage").alias("avg_tip_percentage")))


def dashboard_cube(one_weather: DataFrame) -> DataFrame:
    """Trips, revenue, tips and median duration for every choice of the four dimensions, subtotals included.

    ``grouped_by`` names the dimensions that a row is split by, as a null in one of them can also be a value. Trips are
    first added up per duration, so the sixteen groupings and their exact medians work on few rows.
    """
    by_duration = (one_weather.withColumn("pickup_month", month_start_ntz("tpep_pickup_datetime"))
                   .groupBy(*CUBE_DIMENSIONS, "duration_minutes")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue"),
                        F.sum("tip_percentage").alias("tips"), F.count("tip_percentage").alias("tipped")))
    chosen = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS])
    return (by_duration.cube(*CUBE_DIMENSIONS)
            .agg(chosen.alias("grouped_by"), F.sum("n").alias("trips"), F.sum("revenue").alias("revenue"),
                 F.try_divide(F.sum("tips"), F.sum("tipped")).alias("avg_tip_percentage"),
                 F.percentile("duration_minutes", F.lit(0.5), F.col("n")).alias("median_minutes"))
            # Without any trips there is no combination of values, so no grand total either.
            .where("trips > 0")
            .select("grouped_by", *CUBE_DIMENSIONS, "trips", "revenue", "avg_tip_percentage", "median_minutes"))
