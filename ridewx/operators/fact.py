"""The trip fact: raw trips with their pickup zone and six derived features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewx.functions.timecols import ntz_literal
from ridewx.functions.trip import trip_feature_columns
from ridewx.operators.joins import DEFAULT_BROADCAST_ROW_LIMIT, broadcast_if_small
from ridewx.operators.zones import zone_keys

_ZONE_KEY = "_zone_key"


def attach_pickup_zone(trips: DataFrame, zones_typed: DataFrame,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left-join each trip to the zone rows whose key equals its ``pulocationid``.

    A trip matching no zone keeps null zone attributes; a key listed twice
    gives two rows. The lookup is broadcast after a size check, so the trips
    are never shuffled for this join and a hot pickup zone causes no skew.
    """
    attrs = [c for c in zones_typed.columns if c != "locationid"]
    z = (zones_typed.where(F.col("locationid").isNotNull())
         .select(F.col("locationid").alias(_ZONE_KEY), *attrs))
    z = broadcast_if_small(z, max_broadcast_rows)
    joined = trips.join(z, F.col("pulocationid") == F.col(_ZONE_KEY), "left")
    return joined.select(*trips.columns, *attrs)


def build_trip_fact(trips: DataFrame, zones_typed: DataFrame,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Trips with pickup zone attributes and the six features; filters nothing."""
    return attach_pickup_zone(trips, zones_typed, max_broadcast_rows).withColumns(trip_feature_columns())


def _matched_zone_flag(trips: DataFrame, zones_typed: DataFrame,
                       max_broadcast_rows: int) -> DataFrame:
    keys = broadcast_if_small(
        zone_keys(zones_typed).select(F.col("locationid").alias(_ZONE_KEY), F.lit(True).alias("_zone_known")),
        max_broadcast_rows)
    return trips.join(keys, F.col("pulocationid") == F.col(_ZONE_KEY), "left").drop(_ZONE_KEY)


def quarantine_reason(period_start: dt.datetime, period_end: dt.datetime) -> Column:
    """First rule a trip breaks, or null; needs the ``_zone_known`` flag column."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    dist = F.col("trip_distance")
    start = ntz_literal(period_start)
    end = ntz_literal(period_end)
    return (F.when(pickup.isNull() | (pickup < start) | (pickup >= end), "pickup_outside_period")
            .when(dropoff.isNull() | (dropoff < pickup), "dropoff_before_pickup")
            .when(dist.isNull() | F.isnan(dist) | (dist < 0), "bad_distance")
            .when(F.col("_zone_known").isNull(), "unknown_pickup_zone"))


def classify_trips(trips: DataFrame, zones_typed: DataFrame, period_start: dt.datetime,
                   period_end: dt.datetime,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Every trip with ``reason`` (null for an accepted row); rows are never dropped."""
    flagged = _matched_zone_flag(trips, zones_typed, max_broadcast_rows)
    return flagged.withColumn("reason", quarantine_reason(period_start, period_end)).select(
        *trips.columns, "reason")


def split_quarantine(trips: DataFrame, zones_typed: DataFrame, period_start: dt.datetime,
                     period_end: dt.datetime,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(accepted trips, quarantined trips with ``reason``); together they are the input."""
    classified = classify_trips(trips, zones_typed, period_start, period_end, max_broadcast_rows)
    accepted = classified.where(F.col("reason").isNull()).drop("reason")
    quarantined = classified.where(F.col("reason").isNotNull())
    return accepted, quarantined
