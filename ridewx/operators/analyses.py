"""Analyses of demand, durations and tipping, over the fact and the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewx.functions.timecols import hour_floor_ntz, ntz_literal
from ridewx.operators.joins import DEFAULT_BROADCAST_ROW_LIMIT, broadcast_if_small
from ridewx.operators.stats import (
    approx_quantiles_by_group,
    median_from_counts,
    pearson,
    rank_by_count,
    value_counts,
)


def _count(name: str = "trips") -> Column:
    return F.count(F.lit(1)).alias(name)


def duration_bucket(minutes, edges=(10.0, 30.0)) -> Column:
    """``invalid`` (null or negative), ``short`` (< edges[0]), ``medium`` (< edges[1]) or ``long``."""
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return (F.when(m.isNull() | (m < 0), "invalid").when(m < edges[0], "short")
            .when(m < edges[1], "medium").otherwise("long"))


DURATION_BUCKETS = ("short", "medium", "long", "invalid")


def duration_distribution(fact: DataFrame, edges=(10.0, 30.0)) -> DataFrame:
    """Trips, share and exact median duration per duration bucket; always four rows.

    One scan: rows are counted per (bucket, duration) value, and both the
    bucket totals and the medians come from those counts.
    """
    b = fact.select(duration_bucket("duration_minutes", edges).alias("bucket"), "duration_minutes")
    counts = value_counts(b, ["bucket"], "duration_minutes")
    trips = counts.groupBy("bucket").agg(F.sum("_k").alias("trips"))
    medians = median_from_counts(counts, ["bucket"], "duration_minutes", out_col="median_minutes")
    # The four bucket labels, so an empty bucket still reports zero trips; the
    # totals and medians have at most one row per label, so broadcasting is safe.
    labels = fact.sparkSession.createDataFrame([(x,) for x in DURATION_BUCKETS], "bucket string")
    total = F.sum("trips").over(Window.partitionBy())
    return (labels.join(F.broadcast(trips), "bucket", "left").join(F.broadcast(medians), "bucket", "left")
            .select("bucket", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), "median_minutes")
            .withColumn("share", F.coalesce(F.try_divide(F.col("trips"), total), F.lit(0.0)))
            .select("bucket", "trips", "share", "median_minutes"))


def tips_by_distance(fact: DataFrame) -> DataFrame:
    """Trips and mean tip percentage per distance band."""
    return fact.groupBy("distance_band").agg(_count(), F.avg("tip_percentage").alias("avg_tip_percentage"))


def busiest_hours(fact: DataFrame, k: int = 24) -> DataFrame:
    """Trips per pickup hour of day, ranked (ties to the earlier hour), top ``k``."""
    counts = fact.where(F.col("pickup_hour_of_day").isNotNull()).groupBy("pickup_hour_of_day").agg(_count())
    return rank_by_count(counts, "pickup_hour_of_day", k=k).select(
        "pickup_hour_of_day", "trips", F.col("trip_rank").cast("int"))


def distance_tip_correlation(fact: DataFrame) -> DataFrame:
    """Pearson's r of trip distance and tip percentage over complete pairs."""
    return pearson(fact, "trip_distance", "tip_percentage")


def peak_temperature(one_weather: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest calendar hours, each hour's temperature and their mean."""
    hourly = (one_weather.where(F.col("tpep_pickup_datetime").isNotNull())
              .groupBy(hour_floor_ntz("tpep_pickup_datetime").alias("pickup_hour"))
              .agg(_count(), F.max("temperature").alias("temperature")))
    top = rank_by_count(hourly, "pickup_hour", k=k)
    return top.select("pickup_hour", "trips", F.col("trip_rank").cast("int"), "temperature",
                      F.avg("temperature").over(Window.partitionBy()).alias("mean_peak_temperature"))


def wind_band(speed, edges=(5.0, 10.0)) -> Column:
    """``calm`` (< edges[0]), ``breezy`` (< edges[1]), ``windy``, or ``unknown`` for null."""
    s = F.col(speed) if isinstance(speed, str) else speed
    return (F.when(s.isNull(), "unknown").when(s < edges[0], "calm")
            .when(s < edges[1], "breezy").otherwise("windy"))


def trips_per_hour(fact: DataFrame) -> DataFrame:
    """Fact rows per pickup hour (``hour_start``), combined on each task before the shuffle."""
    return (fact.where(F.col("tpep_pickup_datetime").isNotNull())
            .groupBy(hour_floor_ntz("tpep_pickup_datetime").alias("hour_start"))
            .agg(_count("hour_trips")))


def hourly_demand_with_weather(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Dimension hours with the trips picked up in each (0 when none)."""
    return (dim.join(trips_per_hour(fact), "hour_start", "left")
            .withColumn("hour_trips", F.coalesce("hour_trips", F.lit(0)).cast("bigint")))


def weather_demand_impact(fact: DataFrame, dim: DataFrame, wind_edges=(5.0, 10.0)) -> DataFrame:
    """Observed hours, trips and trips per hour by weather category and wind band."""
    hours = hourly_demand_with_weather(fact, dim).withColumn("wind_band", wind_band("wind_speed", wind_edges))
    return (hours.groupBy("weather_category", "wind_band")
            .agg(F.count(F.lit(1)).alias("observed_hours"), F.sum("hour_trips").alias("trips"),
                 F.avg("temperature").alias("avg_temperature"), F.avg("humidity").alias("avg_humidity"))
            .withColumn("trips_per_hour", F.col("trips") / F.col("observed_hours"))
            .select("weather_category", "wind_band", "observed_hours", "trips", "trips_per_hour",
                    "avg_temperature", "avg_humidity"))


def behaviour_by_weather(one_weather: DataFrame) -> DataFrame:
    """Trips, mean duration and mean tip amount per weather category."""
    return one_weather.groupBy("weather_category").agg(
        _count(), F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.avg("tip_amount").alias("avg_tip_amount"))


def high_value_by_hour(one_weather: DataFrame, min_trips: int = 10, min_spent: float = 300.0,
                       min_tip_percentage: float = 15.0, group_col: str = "passenger_count") -> DataFrame:
    """Trips of the high-value groups per pickup hour of day, ranked (ties to the earlier hour).

    One scan: rows are aggregated per (group, hour of day), at most groups x
    24 rows; group totals come from a window over that small table, so the
    trips are read once and never joined back.
    """
    per_hour = (one_weather.where(F.col(group_col).isNotNull())
                .groupBy(group_col, "pickup_hour_of_day")
                .agg(_count(), F.sum("total_amount").alias("_spent"),
                     F.sum("tip_percentage").alias("_tip_sum"), F.count("tip_percentage").alias("_tip_n")))
    w = Window.partitionBy(group_col)
    qualifying = (per_hour
                  .withColumn("_g_trips", F.sum("trips").over(w))
                  .withColumn("_g_spent", F.sum("_spent").over(w))
                  .withColumn("_g_tip", F.try_divide(F.sum("_tip_sum").over(w), F.sum("_tip_n").over(w)))
                  .where((F.col("_g_trips") > min_trips) & (F.col("_g_spent") > min_spent)
                         & (F.col("_g_tip") > min_tip_percentage)))
    counts = qualifying.groupBy("pickup_hour_of_day").agg(F.sum("trips").alias("trips"))
    return rank_by_count(counts, "pickup_hour_of_day").select(
        "pickup_hour_of_day", F.col("trips").cast("bigint"), F.col("trip_rank").cast("int"))


def tips_by_weather(one_weather: DataFrame) -> DataFrame:
    """Trips and mean tip percentage per weather category."""
    return one_weather.groupBy("weather_category").agg(
        _count(), F.avg("tip_percentage").alias("avg_tip_percentage"))


def hour_spine(spark, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every wall-clock hour from ``start`` up to (not including) ``end``, as ``hour_start``."""
    n_hours = int((end - start).total_seconds() // 3600)
    base = ntz_literal(start)
    return spark.range(n_hours).select(F.timestamp_add("HOUR", F.col("id"), base).alias("hour_start"))


def hourly_trip_counts(trips: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Raw trips in every local hour of [start, end), zero hours included."""
    s, e = ntz_literal(start), ntz_literal(end)
    pickup = F.col("tpep_pickup_datetime")
    counts = (trips.where((pickup >= s) & (pickup < e))
              .groupBy(hour_floor_ntz(pickup).alias("hour_start")).agg(_count()))
    spine = hour_spine(trips.sparkSession, start, end)
    return (spine.join(counts, "hour_start", "left")
            .select("hour_start", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def daily_trip_summary(fact: DataFrame) -> DataFrame:
    """Trips, revenue, mean tip percentage and mean duration per pickup date."""
    return fact.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        _count(), F.sum("total_amount").alias("revenue"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
        F.avg("duration_minutes").alias("avg_duration_minutes"))


def top_pickup_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with most trips; ties to the smaller code, null last."""
    counts = trips.groupBy("pulocationid").agg(_count())
    return rank_by_count(counts, "pulocationid", k=k).select(
        "pulocationid", "trips", F.col("trip_rank").cast("int"))


def tip_rate_by_borough(fact: DataFrame, card_code: int = 1) -> DataFrame:
    """Trips and mean tip percentage per pickup borough, overall and for card payments."""
    card = F.col("payment_type") == card_code
    return fact.groupBy("borough").agg(
        _count(), F.avg("tip_percentage").alias("avg_tip_percentage"),
        F.count_if(F.coalesce(card, F.lit(False))).alias("card_trips"),
        F.avg(F.when(card, F.col("tip_percentage"))).alias("avg_card_tip_percentage"))


def payment_mix(fact: DataFrame) -> DataFrame:
    """Trips, share, amount and mean tip percentage per payment label."""
    agg = fact.groupBy("payment_label").agg(
        _count(), F.sum("total_amount").alias("total_amount_sum"),
        F.avg("tip_percentage").alias("avg_tip_percentage"))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy())
    return agg.select("payment_label", "trips", share.alias("share"), "total_amount_sum", "avg_tip_percentage")


def weekday_demand(fact: DataFrame) -> DataFrame:
    """Trips, distinct pickup dates, trips per day and mean duration per weekday."""
    return (fact.where(F.col("tpep_pickup_datetime").isNotNull())
            .groupBy("pickup_weekday")
            .agg(_count(), F.count_distinct(F.to_date("tpep_pickup_datetime")).alias("days"),
                 F.avg("duration_minutes").alias("avg_duration_minutes"))
            .withColumn("trips_per_day", F.col("trips") / F.col("days"))
            .select("pickup_weekday", "trips", "days", "trips_per_day", "avg_duration_minutes"))


def zone_hour_demand(trips: DataFrame) -> DataFrame:
    """Raw trips per pickup zone and calendar pickup hour."""
    return trips.groupBy("pulocationid", hour_floor_ntz("tpep_pickup_datetime").alias("pickup_hour")).agg(_count())


def tips_by_hour_of_day(fact: DataFrame) -> DataFrame:
    """Trips and mean tip percentage per pickup hour of day."""
    return fact.groupBy("pickup_hour_of_day").agg(_count(), F.avg("tip_percentage").alias("avg_tip_percentage"))


def duration_quantiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of duration per distance band."""
    return approx_quantiles_by_group(fact, ["distance_band"], "duration_minutes",
                                     {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}, accuracy)


def tip_quantiles_by_weather_approx(one_weather: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of tip percentage per weather category."""
    return approx_quantiles_by_group(one_weather, ["weather_category"], "tip_percentage",
                                     {"p50": 0.5, "p90": 0.9}, accuracy)


def weather_coverage(fact: DataFrame, dim: DataFrame,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per pickup date: trips, trips whose pickup hour has dimension weather, and the share."""
    hours = broadcast_if_small(dim.select("hour_start").distinct().withColumn("_has", F.lit(True)),
                               max_broadcast_rows)
    f = fact.withColumn("hour_start", hour_floor_ntz("tpep_pickup_datetime"))
    joined = f.join(hours, "hour_start", "left")
    return (joined.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
            .agg(_count(), F.count_if(F.col("_has").isNotNull()).alias("trips_with_weather"))
            .withColumn("share", F.col("trips_with_weather") / F.col("trips")))


def weather_hour_gaps(dim: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Local hours of [start, end) with no weather observation."""
    spine = hour_spine(dim.sparkSession, start, end)
    return spine.join(dim.select("hour_start"), "hour_start", "left_anti")


def weather_hourly_profile(dim: DataFrame) -> DataFrame:
    """Mean temperature, humidity and wind per local hour of day over observed hours."""
    return (dim.groupBy(F.hour("hour_start").alias("observation_hour"))
            .agg(F.count(F.lit(1)).alias("observed_hours"), F.avg("temperature").alias("avg_temperature"),
                 F.avg("humidity").alias("avg_humidity"), F.avg("wind_speed").alias("avg_wind_speed")))


def zone_pair_flows(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest pickup-to-drop-off zone pairs, with the pickup borough.

    Trips are counted per (pickup, drop-off) code pair, combined on each task
    first; ties rank the smaller pickup code, then drop-off code, first.
    """
    counts = fact.groupBy("pulocationid", "dolocationid").agg(
        _count(), F.max("borough").alias("pickup_borough"))
    return rank_by_count(counts, ["pulocationid", "dolocationid"], k=k).select(
        "pulocationid", "dolocationid", "pickup_borough", "trips", F.col("trip_rank").cast("int"))


def tips_by_borough_and_weather(one_weather: DataFrame) -> DataFrame:
    """Trips and mean tip percentage per pickup borough and weather category."""
    return one_weather.groupBy("borough", "weather_category").agg(
        _count(), F.avg("tip_percentage").alias("avg_tip_percentage"))


def airport_demand_by_weather(one_weather: DataFrame, airport_label: str = "Airport") -> DataFrame:
    """Trips, airport pickups and the airport share per weather category."""
    airport = F.coalesce(F.col("service_zone") == airport_label, F.lit(False))
    return (one_weather.groupBy("weather_category")
            .agg(_count(), F.count_if(airport).alias("airport_trips"))
            .withColumn("airport_share", F.col("airport_trips") / F.col("trips")))


def trips_before_period_by_month(trips: DataFrame, start: dt.datetime) -> DataFrame:
    """Trips whose pickup falls before the loaded period, per pickup month (late deliveries)."""
    pickup = F.col("tpep_pickup_datetime")
    return (trips.where(pickup < ntz_literal(start))
            .groupBy(F.trunc(F.to_date(pickup), "month").alias("pickup_month")).agg(_count()))
