"""Report jobs: analyses, dashboards and quality reports returned as DataFrames.

None of these store anything; each is one lazy plan from the input tables,
so Catalyst prunes columns down to the Parquet scan and combines every
aggregation on each task before it shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridewx.functions.trip import trip_feature_columns
from ridewx.operators import analyses as A
from ridewx.operators import quality as Q
from ridewx.operators import dashboard, reconciliation, traffic
from ridewx.operators.drift import monthly_drift
from ridewx.operators.marts import high_value_customers as _high_value
from ridewx.operators.marts import trip_enriched_one_weather as _one_weather
from ridewx.operators.marts import trip_summary_per_hour as _summary
from ridewx.operators.weather import (
    weather_doc_quarantine as _doc_quarantine,
    weather_duplicate_docs as _duplicate_docs,
    weather_late_docs as _late_docs,
)
from ridewx.operators.zones import zone_lookup_conflicts as _zone_conflicts
from ridewx.plans import inputs as I
from ridewx.schemas import TRIP_CODES, TRIP_SCHEMA, WEATHER_COLUMNS


# Analyses over the trip fact.
def duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How trip durations are distributed: trips, share and exact median per duration bucket."""
    return A.duration_distribution(I.fact(spark, tables_dir))


def tips_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether longer trips tip more: trips and mean tip percentage per distance band."""
    return A.tips_by_distance(I.fact(spark, tables_dir))


def busiest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest pickup hours of the day: trips per hour of day, ranked."""
    return A.busiest_hours(I.fact(spark, tables_dir), k=24)


def distance_tip_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether distance and tip percentage move together: Pearson's r over complete pairs."""
    return A.distance_tip_correlation(I.fact(spark, tables_dir))


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard table: trips, revenue, mean tip percentage and mean duration per pickup date."""
    return A.daily_trip_summary(I.fact(spark, tables_dir))


def tip_rate_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tipping by pickup borough, overall and for card payments."""
    return A.tip_rate_by_borough(I.fact(spark, tables_dir))


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard table: trips, share, amounts and tipping per payment label."""
    return A.payment_mix(I.fact(spark, tables_dir))


def weekday_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand by day of week: trips, distinct days, trips per day and mean duration."""
    return A.weekday_demand(I.fact(spark, tables_dir))


def tips_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tipping through the day: trips and mean tip percentage per pickup hour of day."""
    return A.tips_by_hour_of_day(I.fact(spark, tables_dir))


def duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration quartiles and 95th percentile per distance band (bounded rank error)."""
    return A.duration_quantiles_approx(I.fact(spark, tables_dir))


# Analyses over raw trips.
def top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pickup zones with most trips, ranked."""
    return A.top_pickup_zones(I.trips(spark, tables_dir), k=10)


def zone_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand matrix: raw trips per pickup zone and calendar pickup hour."""
    return A.zone_hour_demand(I.trips(spark, tables_dir))


def hourly_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand series: raw trips in every local hour of the loaded period, zero hours included."""
    return A.hourly_trip_counts(I.trips(spark, tables_dir), I.PERIOD_START, I.PERIOD_END)


# Analyses joining trips and weather.
def trip_enriched_one_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row once, with the dimension weather of its pickup hour."""
    return I.one_weather(spark, tables_dir)


def trip_summary_per_hour_one_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trip summary by weather category without weather fan-out."""
    return _summary(I.one_weather(spark, tables_dir))


def high_value_customers_one_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-value passenger-count groups computed without weather fan-out."""
    return _high_value(I.one_weather(spark, tables_dir))


def peak_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature during demand peaks: the ten busiest calendar hours and their mean temperature."""
    return A.peak_temperature(I.one_weather(spark, tables_dir), k=10)


def weather_demand_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether wind or rain change demand: trips per observed hour by weather category and wind band."""
    return A.weather_demand_impact(I.fact(spark, tables_dir), I.dim(spark, tables_dir))


def behaviour_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How trips differ by weather: volume, mean duration and mean tip amount per category."""
    return A.behaviour_by_weather(I.one_weather(spark, tables_dir))


def high_value_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When high-value customer groups ride: their trips per pickup hour of day, ranked."""
    return A.high_value_by_hour(I.one_weather(spark, tables_dir))


def tips_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether weather affects tipping: trips and mean tip percentage per weather category."""
    return A.tips_by_weather(I.one_weather(spark, tables_dir))


def tip_quantiles_by_weather_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of tip percentage per weather category."""
    return A.tip_quantiles_by_weather_approx(I.one_weather(spark, tables_dir))


def weather_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trips per day find weather for their pickup hour."""
    return A.weather_coverage(I.fact(spark, tables_dir), I.dim(spark, tables_dir))


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest pickup-to-drop-off zone pairs, for routing and supply planning."""
    return A.zone_pair_flows(I.fact_once(spark, tables_dir), k=20)


def tips_by_borough_and_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean tip percentage per pickup borough and weather category."""
    return A.tips_by_borough_and_weather(I.one_weather_once(spark, tables_dir))


def airport_demand_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether bad weather shifts demand to the airports: airport share of pickups per category."""
    return A.airport_demand_by_weather(I.one_weather_once(spark, tables_dir))


def trips_before_period_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late deliveries: trips whose pickup falls before the loaded period, per pickup month."""
    return A.trips_before_period_by_month(I.trips(spark, tables_dir), I.PERIOD_START)


# Weather reports.
def weather_hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local hours of the loaded period with no weather observation at all."""
    return A.weather_hour_gaps(I.dim(spark, tables_dir), I.PERIOD_START, I.PERIOD_END)


def weather_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical weather by local hour of day over observed hours."""
    return A.weather_hourly_profile(I.dim(spark, tables_dir))


def weather_doc_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents that give no valid observation, with the first rule they break."""
    return _doc_quarantine(I.docs(spark, tables_dir))


def weather_duplicate_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents landed more than once, under one or several file names."""
    return _duplicate_docs(I.docs(spark, tables_dir))


def weather_late_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed more than an hour after their observation time, and how late."""
    return _late_docs(I.docs(spark, tables_dir))


def weather_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every weather column in one row."""
    cols = [c for c in WEATHER_COLUMNS if c != "loaded_at"]
    return Q.null_profile(I.weather(spark, tables_dir), cols)


def weather_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of key, null and range checks on the weather rows."""
    return Q.weather_quality_report(I.weather(spark, tables_dir))


# Trip quality reports.
def trip_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every raw trip column in one row, as the batch job profiles before transforming."""
    return Q.null_profile(I.trips(spark, tables_dir))


def trip_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the trip file provides the columns the jobs use, with usable types."""
    return Q.schema_check(I.trips(spark, tables_dir))


def duplicate_trip_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records delivered more than once: each set of identical rows with its copies."""
    return Q.duplicate_row_groups(I.trips(spark, tables_dir))


def pickup_zone_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zone codes with no lookup entry and the trips using them."""
    return Q.pickup_zone_misses(I.trips(spark, tables_dir), I.zones(spark, tables_dir))


def dropoff_zone_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off zone codes with no lookup entry and the trips using them."""
    return Q.pickup_zone_misses(I.trips(spark, tables_dir), I.zones(spark, tables_dir), "dolocationid")


def zone_lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup lines whose key is not an integer or is listed more than once."""
    return _zone_conflicts(I.zones_raw(spark, tables_dir))


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of key, null and range checks on raw trips for the loaded period."""
    return Q.trip_quality_report(I.trips(spark, tables_dir), I.zones(spark, tables_dir),
                                 I.PERIOD_START, I.PERIOD_END)


def monthly_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a monthly delivery changed silently: each column's values against the month before."""
    months = [dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1)]
    columns = [f.name for f in TRIP_SCHEMA.fields if not isinstance(f.dataType, T.TimestampNTZType)]
    return monthly_drift(I.trips(spark, tables_dir), "tpep_pickup_datetime", months, columns, TRIP_CODES)


def trip_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten fact rows of a few derived columns, in a repeatable order."""
    cols = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "duration_minutes",
            "distance_band", "payment_label"]
    return Q.preview(I.fact(spark, tables_dir), 10, cols)


# Movements of taxis.
def taxis_in_use_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many taxis are occupied at once: peak and average per hour of the loaded period."""
    return traffic.taxis_in_use_by_hour(I.trips(spark, tables_dir), I.PERIOD_START, I.PERIOD_END)


def zone_taxi_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where taxis pile up or run short: arrivals, departures and running balance per zone and hour."""
    return traffic.zone_taxi_balance(I.trips(spark, tables_dir))


def zone_pair_flows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the flows between zones change: trips per zone pair and date, and on the day before."""
    return traffic.zone_pair_flows_by_day(I.trips(spark, tables_dir))


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and revenue per pickup date in the raw trips, the fact and the enriched mart."""
    return reconciliation.mart_reconciliation(I.trips(spark, tables_dir), I.zones(spark, tables_dir), I.weather(spark, tables_dir))


# Dashboards in which each trip counts once.
def zone_demand_by_borough_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staffing by area: trips per pickup borough and local hour with the hour's weather."""
    return dashboard.demand_by_borough_and_hour(I.one_weather_by_borough(spark, tables_dir))


def tip_by_payment_and_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tipping dashboard: mean card tip percentage per weather category and distance band."""
    trips = I.trips(spark, tables_dir).withColumns(trip_feature_columns())
    return dashboard.card_tips_by_weather_and_distance(_one_weather(trips, I.dim(spark, tables_dir)))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue, tips and typical duration for all combinations of month, borough, weather and payment."""
    return dashboard.dashboard_cube(I.one_weather_by_borough(spark, tables_dir))
