"""Input tables of the jobs and the composed DataFrames most jobs start from."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ridewx.operators.fact import build_trip_fact
from ridewx.operators.marts import trip_enriched, trip_enriched_one_weather
from ridewx.operators.weather import dim_weather, weather_observations
from ridewx.operators.zones import borough_per_key, normalize_zone_key, one_zone_per_key
from ridewx.session import table_path
from ridewx.sources.tables import table_exists
from ridewx.sources.trips import read_trips
from ridewx.sources.weather_docs import read_weather_docs
from ridewx.sources.zones import read_zones

# The loaded period of trips, in local wall-clock time: [start, end).
PERIOD_START = dt.datetime(2025, 11, 1)
PERIOD_END = dt.datetime(2026, 2, 1)


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips of the folder."""
    return read_trips(spark, table_path(tables_dir, "trips"))


def zones_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup as written (a zones.csv if present, else the Parquet copy)."""
    csv = os.path.join(tables_dir, "zones.csv")
    if table_exists(spark, csv):
        return read_zones(spark, csv, "csv")
    return read_zones(spark, table_path(tables_dir, "zones"))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup with an integer key."""
    return normalize_zone_key(zones_raw(spark, tables_dir))


def docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed weather documents of the folder."""
    return read_weather_docs(spark, table_path(tables_dir, "weather_docs"))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact: trips, pickup zone attributes and six features."""
    return build_trip_fact(trips(spark, tables_dir), zones(spark, tables_dir))


def fact_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact with one row per trip, even where the lookup lists a zone twice."""
    return build_trip_fact(trips(spark, tables_dir), one_zone_per_key(zones(spark, tables_dir)))


def weather(spark: SparkSession, tables_dir: str, loaded_at=None) -> DataFrame:
    """Weather rows, one per landed document."""
    return weather_observations(docs(spark, tables_dir), loaded_at=loaded_at)


def dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly weather dimension."""
    return dim_weather(weather(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with every weather row of their pickup hour."""
    return trip_enriched(fact(spark, tables_dir), weather(spark, tables_dir))


def one_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with their pickup hour's dimension weather, one row each."""
    return trip_enriched_one_weather(fact(spark, tables_dir), dim(spark, tables_dir))


def one_weather_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip once, with its pickup hour's dimension weather."""
    return trip_enriched_one_weather(fact_once(spark, tables_dir), dim(spark, tables_dir))


def one_weather_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip once, with its pickup borough and its pickup hour's dimension weather."""
    fact = build_trip_fact(trips(spark, tables_dir), borough_per_key(zones(spark, tables_dir)))
    return trip_enriched_one_weather(fact, dim(spark, tables_dir))
