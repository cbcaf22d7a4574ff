"""Forecast of trips per pickup zone and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewx.functions.timecols import ntz_literal

WEEK = 168  # hours
# Weeks of its own data that the pattern of all zones may count for in one zone's forecast.
BORROWED_WEEKS = (0.5, 2, 8, 32, 128, 512)


def _weekly_pattern(counts: DataFrame, hours: int) -> DataFrame:
    """What the first ``hours`` hours say about each zone and hour of the week.

    Columns: zone, slot, seen (trips), times (how often the slot occurred) and usual (trips to expect from
    the zone's mean and the weekly pattern of all zones).
    """
    times = F.floor((hours - 1 - F.col("slot")) / WEEK) + 1
    seen = (counts.where(F.col("hour") < hours).groupBy("zone", (F.col("hour") % WEEK).alias("slot"))
            .agg(F.sum("trips").alias("seen")))
    zones = seen.groupBy("zone").agg((F.sum("seen") / hours).alias("mean"))
    total = zones.agg(F.sum("mean").alias("total"))
    slots = (seen.groupBy("slot").agg(F.sum("seen").alias("all_seen")).withColumn("times", times).join(F.broadcast(total))
             .select("slot", (F.col("all_seen") / F.col("times") / F.col("total")).alias("pattern")))
    every = zones.withColumn("slot", F.explode(F.expr(f"sequence(0L, {WEEK - 1}L)")))
    return (every.join(seen, ["zone", "slot"], "left").join(slots, "slot", "left")
            .select("zone", "slot", "mean", F.coalesce("seen", F.lit(0)).alias("seen"), F.greatest(times, F.lit(0)).alias("times"),
                    (F.col("mean") * F.coalesce("pattern", F.lit(0.0))).alias("usual")))


def _expected(borrowed: float) -> Column:
    return (F.col("seen") + borrowed * F.col("usual")) / (F.col("times") + borrowed)


def zone_demand_forecast(trips: DataFrame, learn_from: dt.datetime, forecast_from: dt.datetime) -> DataFrame:
    """Trips expected in each zone and hour of the week from ``forecast_from``, beside what happened.

    A zone's forecast mixes its own past in that hour of the week with the pattern of all zones, scaled to the zone. The
    weight of the common pattern is the one that would have predicted the last known week best, so
    quiet zones borrow strength and busy ones keep their own rhythm. Later trips only appear in
    ``actual_trips``. Two simple guesses stand beside it: the same hour a week earlier and the zone's mean.
    """
    hours = int((forecast_from - learn_from) / dt.timedelta(hours=1))
    hour = F.floor(F.timestamp_diff("SECOND", ntz_literal(learn_from), F.col("tpep_pickup_datetime")) / 3600)
    # At most one row for each zone and hour of the period.
    counts = (trips.where((F.col("tpep_pickup_datetime") >= ntz_literal(learn_from)) & F.col("pulocationid").isNotNull())
              .groupBy(F.col("pulocationid").alias("zone"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
              .where(F.col("hour") < hours + WEEK).checkpoint())

    def week(first: int, pattern: DataFrame) -> DataFrame:
        """The pattern laid over the week that begins at hour ``first``, with the trips of that week."""
        placed = pattern.withColumn("hour", first + F.pmod(F.col("slot") - first % WEEK, F.lit(WEEK)))
        return placed.join(counts, ["zone", "hour"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))

    errors = week(hours - WEEK, _weekly_pattern(counts, hours - WEEK)).agg(
        *[F.sum((F.col("trips") - _expected(b)) ** 2) for b in BORROWED_WEEKS]).first()
    borrowed = min(zip((e if e is not None else 0.0 for e in errors), BORROWED_WEEKS))[1]
    before = counts.select("zone", (F.col("hour") + WEEK).alias("hour"), F.col("trips").alias("last_week"))
    return (week(hours, _weekly_pattern(counts, hours)).join(before, ["zone", "hour"], "left")
            .select(F.col("zone").alias("pulocationid"),
                    F.timestamp_add("HOUR", F.col("hour").cast("int"), ntz_literal(learn_from)).alias("hour_start"),
                    F.col("trips").alias("actual_trips"), F.coalesce("last_week", F.lit(0)).alias("last_week_trips"),
                    F.col("mean").alias("mean_trips"), _expected(borrowed).alias("forecast_trips")))
