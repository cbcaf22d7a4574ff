"""Every job by name, for the command line."""

from __future__ import annotations

from ridewx.plans import batch, models, reports, streams, warehouse

# Jobs that store tables take an ``out`` folder; the others return a report.
STORING_JOBS = {
    "trip_fact_build": batch.trip_fact_build,
    "zone_lookup_load": batch.zone_lookup_load,
    "trip_quarantine": batch.trip_quarantine,
    "trip_fact_by_day_write": batch.trip_fact_by_day_write,
    "trip_fact_month_replace": batch.trip_fact_month_replace,
    "weather_batch_backfill": batch.weather_batch_backfill,
    "weather_doc_quarantine": batch.weather_doc_quarantine_job,
    "dim_weather": batch.dim_weather_job,
    "dim_weather_merge": batch.dim_weather_merge,
    "trip_enriched": batch.trip_enriched_job,
    "trip_summary_per_hour": batch.trip_summary_per_hour_job,
    "high_value_customers": batch.high_value_customers_job,
    "marts_refresh": batch.marts_refresh,
    "daily_trip_refresh": batch.daily_trip_refresh,
    "warehouse_publish": warehouse.warehouse_publish,
    "weather_stream_ingest": streams.weather_stream_ingest,
    "weather_stream_resume": streams.weather_stream_resume,
    "weather_hourly_catchup": streams.weather_hourly_catchup,
    "weather_stream_validated": streams.weather_stream_validated,
    "weather_stream_dedup": streams.weather_stream_dedup,
    "weather_stream_dim": streams.weather_stream_dim,
    "weather_polls_per_hour_stream": streams.weather_polls_per_hour_stream,
    "weather_stream_to_marts": streams.weather_stream_to_marts,
}

REPORT_NAMES = [
    "trip_null_profile", "trip_schema_check", "duplicate_trip_groups", "pickup_zone_misses",
    "dropoff_zone_misses", "zone_lookup_conflicts", "trip_preview", "trip_quality_report",
    "weather_duplicate_docs", "weather_late_docs", "weather_hour_gaps",
    "weather_coverage", "weather_quality_report", "weather_null_profile", "weather_hourly_profile",
    "trip_enriched_one_weather", "trip_summary_per_hour_one_weather", "high_value_customers_one_weather",
    "duration_distribution", "tips_by_distance", "busiest_hours", "distance_tip_correlation",
    "peak_temperature", "weather_demand_impact", "behaviour_by_weather", "high_value_by_hour",
    "tips_by_weather", "hourly_trip_counts", "daily_trip_summary", "top_pickup_zones",
    "tip_rate_by_borough", "payment_mix", "weekday_demand", "zone_hour_demand", "tips_by_hour_of_day",
    "duration_quantiles_approx", "tip_quantiles_by_weather_approx", "zone_pair_flows",
    "tips_by_borough_and_weather", "airport_demand_by_weather", "trips_before_period_by_month",
    "taxis_in_use_by_hour", "zone_taxi_balance", "zone_pair_flows_by_day", "mart_reconciliation",
    "zone_demand_by_borough_hour", "tip_by_payment_and_weather", "dashboard_cube", "monthly_drift_check",
]
REPORT_JOBS = {name: getattr(reports, name) for name in REPORT_NAMES}
MODEL_JOBS = {
    "weather_demand_effects": models.weather_demand_effects,
    "tip_percentage_model": models.tip_percentage_model,
    "hourly_demand_forecast": models.hourly_demand_forecast,
    "zone_demand_forecast": models.zone_demand_forecast,
}
ALL_JOBS = {**STORING_JOBS, **REPORT_JOBS, **MODEL_JOBS}
