"""Trips as movements of taxis: how many are under way, where they go and where they pile up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewx.functions.timecols import hour_floor_ntz, ntz_literal

_HOUR = 3_600_000_000  # microseconds


def taxis_in_use_by_hour(trips: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Peak and average number of trips under way in each hour of [start, end).

    Every trip is a start and an end event. Events are added up per instant, so an hour has
    at most as many rows as instants, however many trips it has. Each hour is then swept on its own, from the
    number of trips that the earlier days and hours leave open.
    """
    hours = int((end - start) / dt.timedelta(hours=1))
    pickup, dropoff = (F.timestamp_diff("MICROSECOND", ntz_literal(start), F.col(c)) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    under_way = trips.select(pickup.alias("pickup"), dropoff.alias("dropoff")).where(
        f"dropoff > pickup AND dropoff > 0 AND pickup < {hours * _HOUR}")
    events = under_way.select(F.inline(F.array(F.struct(F.greatest("pickup", F.lit(0)).alias("at"), F.lit(1).alias("change")),
                                               F.struct(F.col("dropoff").alias("at"), F.lit(-1).alias("change")))))
    # An event without change at each full hour keeps quiet hours.
    ticks = trips.sparkSession.range(hours).select((F.col("id") * _HOUR).alias("at"), F.lit(0).alias("change"))
    instants = (events.where(F.col("at") < hours * _HOUR).unionByName(ticks).groupBy("at").agg(F.sum("change").alias("change"))
                .withColumn("hour", F.floor(F.col("at") / _HOUR)))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    within = (instants.withColumn("running", running).groupBy("hour")
              .agg(F.max("running").alias("peak"), F.sum("change").alias("change"),
                   F.sum(F.col("change") * ((F.col("hour") + 1) * _HOUR - F.col("at"))).alias("time"))
              .withColumn("day", F.floor(F.col("hour") / 24)))
    later_days = F.explode(F.sequence(F.col("day") + 1, F.lit((hours - 1) // 24 + 1).cast("long")))
    from_days = (within.groupBy("day").agg(F.sum("change").alias("change")).select(later_days.alias("day"), "change")
                 .groupBy("day").agg(F.sum("change").alias("before_day")))
    earlier = F.sum("change").over(Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    opening = F.coalesce("earlier", F.lit(0)) + F.coalesce("before_day", F.lit(0))
    return (within.withColumn("earlier", earlier).join(from_days, "day", "left")
            .select(F.timestamp_add("HOUR", F.col("hour").cast("int"), ntz_literal(start)).alias("hour_start"),
                    (opening + F.col("peak")).cast("bigint").alias("peak_trips"),
                    ((opening * _HOUR + F.col("time")) / _HOUR).cast("double").alias("avg_trips")))


def zone_taxi_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and the running balance of each zone, per hour with any of them.

    Trips without a zone or a time on one side count on the other side only.
    """
    moves = trips.select(F.inline(F.array(
        F.struct(F.col("pulocationid").alias("zone_id"), hour_floor_ntz("tpep_pickup_datetime").alias("hour_start"),
                 F.lit(1).alias("departure"), F.lit(0).alias("arrival")),
        F.struct(F.col("dolocationid").alias("zone_id"), hour_floor_ntz("tpep_dropoff_datetime").alias("hour_start"),
                 F.lit(0).alias("departure"), F.lit(1).alias("arrival")))))
    hourly = (moves.where("zone_id IS NOT NULL AND hour_start IS NOT NULL").groupBy("zone_id", "hour_start")
              .agg(F.sum("departure").alias("departures"), F.sum("arrival").alias("arrivals")))
    balance = F.sum(F.col("arrivals") - F.col("departures")).over(Window.partitionBy("zone_id").orderBy("hour_start"))
    return hourly.withColumn("balance", balance)


def zone_pair_flows_by_day(trips: DataFrame) -> DataFrame:
    """Trips of each directed zone pair per pickup date, beside those of the day before (0 if none)."""
    daily = (trips.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "pulocationid", "dolocationid")
             .agg(F.count(F.lit(1)).alias("trips")))
    day_before = Window.partitionBy("pulocationid", "dolocationid").orderBy(F.unix_date("pickup_date")).rangeBetween(-1, -1)
    return daily.withColumn("trips_day_before", F.coalesce(F.sum("trips").over(day_before), F.lit(0)))
