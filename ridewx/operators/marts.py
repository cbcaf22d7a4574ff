"""The trip and weather marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewx.functions.timecols import hour_number, hour_start_ntz
from ridewx.operators.joins import DEFAULT_BROADCAST_ROW_LIMIT, broadcast_if_small
from ridewx.operators.weather import local_hour_start
from ridewx.schemas import MART_WEATHER_COLUMNS
from ridewx.session import LOCAL_TIME_ZONE

_HOUR = "_hour"


def _join_weather_by_hour(fact: DataFrame, hourly: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Left-join fact rows to weather rows keyed by the start of their local hour (``_hour``).

    Weather is at most a few rows per hour, so it is broadcast after a size
    check and the fact is streamed through the join without a shuffle.
    """
    w = broadcast_if_small(hourly.withColumn(_HOUR, hour_number(_HOUR)), max_broadcast_rows).alias("_w")
    f = fact.alias("_f")
    joined = f.join(w, hour_number("_f.tpep_pickup_datetime") == F.col(f"_w.{_HOUR}"), "left")
    return joined.select(*[F.col(f"_f.`{c}`") for c in fact.columns],
                         *[F.col(f"_w.`{c}`") for c in MART_WEATHER_COLUMNS])


def trip_enriched(fact: DataFrame, weather: DataFrame, tz: str = LOCAL_TIME_ZONE,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Each fact row paired with every weather row of its local pickup hour.

    A trip with no weather that hour appears once with null weather; one with
    n observations appears n times. Weather rows with no timestamp match
    nothing.
    """
    hourly = (weather.where(F.col("timestamp").isNotNull())
              .select(local_hour_start("timestamp", tz).alias(_HOUR), *MART_WEATHER_COLUMNS))
    return _join_weather_by_hour(fact, hourly, max_broadcast_rows)


def trip_enriched_one_weather(fact: DataFrame, dim: DataFrame,
                              max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Each fact row exactly once, with its pickup hour's dimension weather or nulls."""
    hourly = dim.select(F.col("hour_start").alias(_HOUR), *MART_WEATHER_COLUMNS)
    return _join_weather_by_hour(fact, hourly, max_broadcast_rows)


def trip_summary_per_hour(enriched: DataFrame) -> DataFrame:
    """Trips, mean duration and mean tip percentage per pickup hour and weather category.

    The mean tip is the mean of per-row percentages; a null category is its
    own group.
    """
    return (enriched.groupBy(hour_number("tpep_pickup_datetime").alias("pickup_hour"),
                             "weather_category")
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 F.avg("duration_minutes").alias("avg_trip_duration"),
                 F.avg("tip_percentage").alias("avg_tip_percentage"))
            .withColumn("pickup_hour", hour_start_ntz("pickup_hour")))


def known_passengers(df: DataFrame, group_col: str = "passenger_count") -> DataFrame:
    """Rows whose customer-group key is present; 0 is a valid key."""
    return df.where(F.col(group_col).isNotNull())


def high_value_filter(groups: DataFrame, min_trips: int = 10, min_spent: float = 300.0,
                      min_tip_percentage: float = 15.0) -> DataFrame:
    """Groups whose trips, spend and mean tip percentage all strictly exceed the thresholds."""
    return groups.where((F.col("total_trips") > min_trips) & (F.col("total_spent") > min_spent)
                        & (F.col("avg_tip_percentage") > min_tip_percentage))


def high_value_customers(enriched: DataFrame, min_trips: int = 10, min_spent: float = 300.0,
                         min_tip_percentage: float = 15.0,
                         group_col: str = "passenger_count") -> DataFrame:
    """Customer groups with many trips, high spend and generous tips (all strict).

    Rows with a null group key are dropped first; 0 is a valid key.
    """
    groups = (known_passengers(enriched, group_col)
              .groupBy(group_col)
              .agg(F.count(F.lit(1)).alias("total_trips"),
                   F.sum("total_amount").alias("total_spent"),
                   F.avg("tip_percentage").alias("avg_tip_percentage")))
    return high_value_filter(groups, min_trips, min_spent, min_tip_percentage)
