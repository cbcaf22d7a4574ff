"""Null profiles and duplicate groups on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ridewx.operators.quality import duplicate_row_groups, null_profile, trip_quality_report
from ridewx.schemas import TRIP_SCHEMA


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([(None, float("nan"), ""), (1, 2.0, " "), (None, None, None)],
                               "a int, b double, c string")
    assert tuple(null_profile(df).first()) == (2, 1, 1)


def test_null_profile_of_an_empty_table_is_zeros(spark):
    df = spark.createDataFrame([], "a int, b double")
    assert tuple(null_profile(df).first()) == (0, 0)


def test_duplicate_groups_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, 3.0), (2, 4.0)], "a int, b double")
    got = sorted(tuple(r) for r in duplicate_row_groups(df).collect())
    assert got == [(1, None, 3)]


@pytest.mark.parametrize("limit", [0, 100])
def test_only_rows_with_a_repeated_digest_are_grouped_by_value(spark, limit):
    rows = [(0.0, "a"), (-0.0, "a"), (float("nan"), None), (float("nan"), None), (None, "b"), (1.0, "b"), (2.0, None)]
    groups = duplicate_row_groups(spark.createDataFrame(rows, "a double, b string"), max_broadcast_rows=limit)
    assert sorted(map(str, groups.collect())) == ["Row(a=0.0, b='a', copies=2)", "Row(a=nan, b=None, copies=2)"]
    assert "LeftSemi" in groups._jdf.queryExecution().optimizedPlan().toString()


def test_trip_report_counts_without_grouping_every_trip(spark):
    trip = {"vendorid": 1, "pulocationid": 7, "tpep_pickup_datetime": dt.datetime(2025, 11, 2), "fare_amount": -1.0, "trip_distance": 2.0}
    rows = [{f.name: r.get(f.name) for f in TRIP_SCHEMA} for r in [trip, trip, trip, trip | {"pulocationid": 8, "fare_amount": 3.0}]]
    zones = spark.createDataFrame([(7, "a", "b", "c")], "locationid int, borough string, zone string, service_zone string")
    report = trip_quality_report(spark.createDataFrame(rows, TRIP_SCHEMA), zones, dt.datetime(2025, 11, 1), dt.datetime(2026, 2, 1))
    assert {r.check_name: r.violations for r in report.collect() if r.violations} == {
        "duplicate_rows": 2, "null_passenger_count": 4, "non_positive_fare": 3, "unmatched_pickup_zone": 1}
    assert "LeftSemi" in report._jdf.queryExecution().optimizedPlan().toString()
