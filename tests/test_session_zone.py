"""Results do not depend on the session time zone of the caller's session."""

from __future__ import annotations

import pytest

from ridewx.plans import batch, reports, streams
from ridewx.plans.reference_sql import REFERENCE_SQL
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

JOBS = {
    "dim_weather": batch.dim_weather_job,
    "trip_summary_per_hour": batch.trip_summary_per_hour_job,
    "weather_hour_gaps": reports.weather_hour_gaps,
    "hourly_trip_counts": reports.hourly_trip_counts,
    "trip_quarantine": batch.trip_quarantine,
    "daily_trip_summary": reports.daily_trip_summary,
    "weather_polls_per_hour_stream": streams.weather_polls_per_hour_stream,
    "trip_fact_month_replace": batch.trip_fact_month_replace,
}


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_under_another_session_zone(spark, out_dir, name, zone):
    tables = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        job = JOBS[name]
        try:
            df = job(spark, tables, out=out_dir)
        except TypeError:
            df = job(spark, tables)
        assert_matches_sql(df, REFERENCE_SQL[name], tables)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
