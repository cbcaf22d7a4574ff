"""Every deterministic job equals its reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from ridewx.plans import batch, reports, streams
from ridewx.plans.reference_sql import REFERENCE_SQL
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

JOBS = {
    "trip_fact_build": batch.trip_fact_build,
    "trip_null_profile": reports.trip_null_profile,
    "zone_lookup_load": batch.zone_lookup_load,
    "trip_quarantine": batch.trip_quarantine,
    "duplicate_trip_groups": reports.duplicate_trip_groups,
    "pickup_zone_misses": reports.pickup_zone_misses,
    "zone_lookup_conflicts": reports.zone_lookup_conflicts,
    "trip_preview": reports.trip_preview,
    "trip_quality_report": reports.trip_quality_report,
    "daily_trip_refresh": batch.daily_trip_refresh,
    "trip_fact_by_day_write": batch.trip_fact_by_day_write,
    "trip_fact_month_replace": batch.trip_fact_month_replace,
    "weather_doc_quarantine": batch.weather_doc_quarantine_job,
    "weather_duplicate_docs": reports.weather_duplicate_docs,
    "weather_late_docs": reports.weather_late_docs,
    "weather_hour_gaps": reports.weather_hour_gaps,
    "weather_coverage": reports.weather_coverage,
    "dim_weather": batch.dim_weather_job,
    "dim_weather_merge": batch.dim_weather_merge,
    "weather_stream_dim": streams.weather_stream_dim,
    "weather_polls_per_hour_stream": streams.weather_polls_per_hour_stream,
    "weather_stream_to_marts": streams.weather_stream_to_marts,
    "weather_quality_report": reports.weather_quality_report,
    "weather_null_profile": reports.weather_null_profile,
    "weather_hourly_profile": reports.weather_hourly_profile,
    "trip_enriched": batch.trip_enriched_job,
    "trip_summary_per_hour": batch.trip_summary_per_hour_job,
    "high_value_customers": batch.high_value_customers_job,
    "marts_refresh": batch.marts_refresh,
    "trip_enriched_one_weather": reports.trip_enriched_one_weather,
    "trip_summary_per_hour_one_weather": reports.trip_summary_per_hour_one_weather,
    "high_value_customers_one_weather": reports.high_value_customers_one_weather,
    "duration_distribution": reports.duration_distribution,
    "tips_by_distance": reports.tips_by_distance,
    "busiest_hours": reports.busiest_hours,
    "distance_tip_correlation": reports.distance_tip_correlation,
    "peak_temperature": reports.peak_temperature,
    "weather_demand_impact": reports.weather_demand_impact,
    "behaviour_by_weather": reports.behaviour_by_weather,
    "high_value_by_hour": reports.high_value_by_hour,
    "tips_by_weather": reports.tips_by_weather,
    "hourly_trip_counts": reports.hourly_trip_counts,
    "daily_trip_summary": reports.daily_trip_summary,
    "top_pickup_zones": reports.top_pickup_zones,
    "tip_rate_by_borough": reports.tip_rate_by_borough,
    "payment_mix": reports.payment_mix,
    "weekday_demand": reports.weekday_demand,
    "zone_hour_demand": reports.zone_hour_demand,
    "tips_by_hour_of_day": reports.tips_by_hour_of_day,
    "dropoff_zone_misses": reports.dropoff_zone_misses,
    "zone_pair_flows": reports.zone_pair_flows,
    "tips_by_borough_and_weather": reports.tips_by_borough_and_weather,
    "airport_demand_by_weather": reports.airport_demand_by_weather,
    "trips_before_period_by_month": reports.trips_before_period_by_month,
    "taxis_in_use_by_hour": reports.taxis_in_use_by_hour,
    "zone_taxi_balance": reports.zone_taxi_balance,
    "zone_pair_flows_by_day": reports.zone_pair_flows_by_day,
    "mart_reconciliation": reports.mart_reconciliation,
    "zone_demand_by_borough_hour": reports.zone_demand_by_borough_hour,
    "tip_by_payment_and_weather": reports.tip_by_payment_and_weather,
    "dashboard_cube": reports.dashboard_cube,
    "monthly_drift_check": reports.monthly_drift_check,
}


def test_every_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, out_dir, name, scale):
    tables = data_dir(scale)
    job = JOBS[name]
    try:
        df = job(spark, tables, out=out_dir)
    except TypeError:
        df = job(spark, tables)
    assert_matches_sql(df, REFERENCE_SQL[name], tables)
