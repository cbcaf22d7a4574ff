"""Jobs whose output is not fixed exactly: checked against bounds or the reference transform."""

from __future__ import annotations

import math

import pytest

from ridewx.plans import batch, reports, streams
from ridewx.plans import inputs as I
from ridewx.plans.reference_sql import WEATHER_CTE
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

WEATHER_NO_LOAD = ["temperature", "humidity", "wind_speed", "condition", "timestamp", "weather_category",
                   "observation_hour", "day_of_week"]


def _within_rank_bounds(values, q, got):
    v = sorted(values)
    n = len(v)
    lo = v[max(1, math.ceil(q * n - 0.01 * n)) - 1]
    hi = v[min(n, math.ceil(q * n + 0.01 * n)) - 1]
    return lo <= got <= hi


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_duration_quantiles_within_rank_error(spark, scale):
    tables = data_dir(scale)
    fact = I.fact(spark, tables).select("distance_band", "duration_minutes").toPandas()
    for r in reports.duration_quantiles_approx(spark, tables).collect():
        vals = fact[(fact.distance_band == r.distance_band) & fact.duration_minutes.notna()].duration_minutes
        assert r.n == len(vals)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            assert _within_rank_bounds(list(vals), q, r[name]), (r.distance_band, name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tip_quantiles_within_rank_error(spark, scale):
    tables = data_dir(scale)
    ow = I.one_weather(spark, tables).select("weather_category", "tip_percentage").toPandas()
    for r in reports.tip_quantiles_by_weather_approx(spark, tables).collect():
        cat = ow.weather_category.isna() if r.weather_category is None else ow.weather_category == r.weather_category
        vals = ow[cat & ow.tip_percentage.notna()].tip_percentage
        assert r.n == len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            assert _within_rank_bounds(list(vals), q, r[name])


def test_schema_check_of_the_trip_file(spark):
    rows = {r.column: (r.expected, r.found, r.ok) for r in reports.trip_schema_check(spark, data_dir("sf0.001")).collect()}
    assert len(rows) == 9 and all(ok for _, _, ok in rows.values())
    assert rows["tpep_pickup_datetime"] == ("timestamp", "timestamp_ntz", True)
    assert rows["passenger_count"] == ("integer", "bigint", True)
    assert rows["pulocationid"] == ("integer", "int", True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", [batch.weather_batch_backfill, streams.weather_stream_ingest,
                                 streams.weather_stream_resume, streams.weather_hourly_catchup])
def test_weather_rows_equal_the_reference_transform(spark, out_dir, job, scale):
    tables = data_dir(scale)
    df = job(spark, tables, out=out_dir).select(*WEATHER_NO_LOAD)
    sql = "with " + WEATHER_CTE + "\nselect " + ", ".join(WEATHER_NO_LOAD) + " from weather"
    assert_matches_sql(df, sql, tables)


def test_validated_stream_keeps_exactly_the_valid_documents(spark, out_dir):
    tables = data_dir("odd")
    valid = streams.weather_stream_validated(spark, tables, out=out_dir).select(*WEATHER_NO_LOAD)
    quarantined = reports.weather_doc_quarantine(spark, tables).count()
    assert valid.count() + quarantined == I.docs(spark, tables).count()
    assert valid.where("timestamp is null or temperature is null or condition is null").count() == 0


def test_dedup_stream_one_row_per_observation_time(spark, out_dir):
    tables = data_dir("odd")
    rows = streams.weather_stream_dedup(spark, tables, out=out_dir)
    assert rows.count() == rows.select("timestamp").distinct().count()
    expected = I.weather(spark, tables).where("timestamp is not null").select("timestamp").distinct().count()
    assert rows.count() == expected
