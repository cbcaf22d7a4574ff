"""Forecasts: quality on the given trips, independence from later trips, and quiet zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridewx.operators.zone_forecast import zone_demand_forecast
from ridewx.plans import inputs as I
from ridewx.plans import models
from tests.conftest import data_dir

START, WEEK_START = dt.datetime(2025, 11, 1), dt.datetime(2026, 1, 25)


def test_zone_forecast_beats_simple_guesses_and_ignores_later_trips(spark):
    trips = I.trips(spark, data_dir("sf0.01")).checkpoint()
    table = zone_demand_forecast(trips, START, WEEK_START).toPandas()
    assert len(table) == 168 * table.pulocationid.nunique() and (table.forecast_trips >= 0).all()
    error = {c: ((table[c] - table.actual_trips) ** 2).mean() for c in ("forecast_trips", "last_week_trips", "mean_trips")}
    assert error["forecast_trips"] < min(error["last_week_trips"], error["mean_trips"])
    in_week = trips.where("tpep_pickup_datetime >= timestamp_ntz'2026-01-25' AND tpep_pickup_datetime < timestamp_ntz'2026-02-01'")
    zones = [int(z) for z in table.pulocationid.unique()]
    assert table.actual_trips.sum() == in_week.where(F.col("pulocationid").isin(zones)).count()
    earlier = zone_demand_forecast(trips.where("tpep_pickup_datetime < timestamp_ntz'2026-01-25'"), START, WEEK_START).toPandas()
    both = table.merge(earlier, on=["pulocationid", "hour_start"], suffixes=("", "_early"))
    assert len(both) == len(table) and both.forecast_trips.to_numpy() == pytest.approx(both.forecast_trips_early.to_numpy())
    assert (both.actual_trips_early == 0).all()


def test_zone_forecast_of_few_or_no_trips(spark):
    """Made-up trips: a zone with one trip an hour, and one with a single trip."""
    hours = spark.range(2040).select(F.lit(1).alias("pulocationid"), F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit("2025-11-01").cast("timestamp_ntz")).alias("tpep_pickup_datetime"))
    trips = hours.unionByName(hours.limit(1).withColumn("pulocationid", F.lit(2)))
    rows = zone_demand_forecast(trips, START, WEEK_START).collect()
    assert len(rows) == 336
    assert all(r.forecast_trips == pytest.approx(1, abs=0.1) and r.last_week_trips == 1 for r in rows if r.pulocationid == 1)
    assert zone_demand_forecast(trips.limit(0), START, WEEK_START).count() == 0


def test_hourly_forecast_counts_each_trip_once(spark):
    tables = data_dir("sf0.001")
    inside = I.trips(spark, tables).where("tpep_pickup_datetime >= timestamp_ntz'2025-11-01' AND tpep_pickup_datetime < timestamp_ntz'2026-02-01'")
    assert models.hourly_demand_forecast(spark, tables).agg(F.sum("trips")).first()[0] == inside.count()
