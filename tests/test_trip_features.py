"""Trip feature expressions and the fact build, on hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridewx.functions import trip as TF
from ridewx.operators.fact import build_trip_fact, split_quarantine
from ridewx.operators.zones import normalize_zone_key, zone_lookup_conflicts


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def test_duration_minutes(spark):
    df = spark.createDataFrame(
        [(ts("2025-11-03 10:00:00"), ts("2025-11-03 10:12:30")),
         (ts("2025-11-03 10:12:30"), ts("2025-11-03 10:00:00")),
         (ts("2025-11-03 10:00:00"), None),
         (ts("2025-11-03 10:00:00.900"), ts("2025-11-03 10:00:01.100"))],
        "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(TF.duration_minutes("s", "e")).collect()]
    assert got[0] == 12.5 and got[1] == -12.5 and got[2] is None
    assert abs(got[3] - 1 / 60) < 1e-12  # whole seconds are compared: 0.9 s to 1.1 s is one second


def test_distance_band_edges(spark):
    df = spark.createDataFrame([(1.243,), (1.244,), (3.107,), (3.108,), (-1.0,), (None,)], "m double")
    got = [r[0] for r in df.select(TF.distance_band(TF.distance_km("m"))).collect()]
    assert got == ["0-2 km", "2-5 km", "2-5 km", ">5 km", "0-2 km", ">5 km"]
    km = spark.createDataFrame([(2.0,), (5.0,)], "k double")
    assert [r[0] for r in km.select(TF.distance_band("k")).collect()] == ["0-2 km", "2-5 km"]


def test_payment_label(spark):
    df = spark.createDataFrame([(0,), (5,), (7,), (None,)], "p bigint")
    got = [r[0] for r in df.select(TF.payment_label("p")).collect()]
    assert got == ["Flex Fare trip", "Unknown", "Other/Unknown", "Other/Unknown"]


def test_tip_percentage(spark):
    df = spark.createDataFrame([(2.0, 10.0), (2.0, 0.0), (2.0, -5.0), (2.0, None), (None, 10.0)],
                               "tip double, fare double")
    got = [r[0] for r in df.select(TF.tip_percentage("tip", "fare")).collect()]
    assert got == [20.0, 0.0, 0.0, 0.0, None]


def test_pickup_weekday_and_hour(spark):
    df = spark.createDataFrame([(ts("2024-01-07 05:00:00"),), (ts("2024-01-06 23:59:59"),), (None,)],
                               "t timestamp_ntz")
    got = df.select(TF.pickup_weekday("t"), TF.pickup_hour_of_day("t")).collect()
    assert [tuple(r) for r in got] == [("Dimanche", 5), ("Samedi", 23), (None, None)]


def test_time_helpers_ignore_session_zone(spark):
    from ridewx.functions.timecols import hour_floor_ntz, ntz_literal
    df = spark.createDataFrame([(ts("2025-03-09 02:30:00"),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(hour_floor_ntz("t"), TF.duration_minutes(ntz_literal(ts("2025-03-09 01:30:00")),
                                                                 "t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0] == ts("2025-03-09 02:00:00") and got[1] == 60.0


def test_hour_numbers_name_the_calendar_hour(spark):
    from ridewx.functions.timecols import hour_floor_ntz, hour_number, hour_start_ntz
    times = ["1969-12-31 23:59:59.5", "1969-12-31 22:59:59.999999", "1969-12-31 23:00:00", "1900-01-01 05:30:00",
             "1970-01-01 00:00:00", "2025-11-02 01:59:59.999999", "2026-03-08 02:30:00", None]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(hour_start_ntz(hour_number("t")), hour_floor_ntz("t")).collect()
            assert all(start == floor for start, floor in got) and got[-1][0] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


# Zone lookup lines made up for the tests: a padded key, the header repeated, a key
# listed twice and a key that is not an integer.
ZONE_ROWS = [("1", "A", "Z1", "Core Zone"), (" 7", "B ", "Z7", "Outer Zone"),
             ("LocationID", "Borough", "Zone", "service_zone"), ("103", "C", "Z103a", "Core Zone"),
             ("103", "C", "Z103b", "Core Zone"), ("7.5", "D", "bad", None)]


def _trips(spark, rows):
    from ridewx.schemas import TRIP_SCHEMA
    full = []
    for pu, pickup, dropoff, dist in rows:
        full.append((1, pickup, dropoff, 1, dist, 1, "N", pu, 1, 1, 10.0, 0.0, 0.5, 2.0, 0.0, 1.0,
                     13.5, 2.5, 0.0, 0.0))
    return spark.createDataFrame(full, TRIP_SCHEMA)


def test_zone_key_and_conflicts(spark):
    zones = spark.createDataFrame(ZONE_ROWS, "locationid string, borough string, zone string, service_zone string")
    keys = [r[0] for r in normalize_zone_key(zones).collect()]
    assert keys == [1, 7, None, 103, 103, None]
    problems = sorted((r.locationid, r.problem) for r in zone_lookup_conflicts(zones).collect())
    assert problems == [("103", "repeated_key"), ("103", "repeated_key"), ("7.5", "not_integer"),
                        ("LocationID", "not_integer")]


def test_fact_join_keeps_unmatched_and_fans_out_repeated_keys(spark):
    zones = normalize_zone_key(spark.createDataFrame(
        ZONE_ROWS, "locationid string, borough string, zone string, service_zone string"))
    p, d = ts("2025-11-03 10:00:00"), ts("2025-11-03 10:10:00")
    trips = _trips(spark, [(7, p, d, 1.0), (999, p, d, 1.0), (None, p, d, 1.0), (103, p, d, 1.0)])
    fact = build_trip_fact(trips, zones)
    rows = sorted((r.pulocationid or -1, r.borough or "", r.zone or "") for r in fact.collect())
    assert rows == [(-1, "", ""), (7, "B ", "Z7"), (103, "C", "Z103a"), (103, "C", "Z103b"), (999, "", "")]


def test_quarantine_law_and_first_rule(spark):
    zones = normalize_zone_key(spark.createDataFrame(
        ZONE_ROWS, "locationid string, borough string, zone string, service_zone string"))
    good, early = ts("2025-11-03 10:00:00"), ts("2024-01-01 00:00:00")
    trips = _trips(spark, [
        (1, good, ts("2025-11-03 10:05:00"), 1.0),          # accepted
        (1, good, ts("2025-11-03 10:05:00"), 1.0),          # repeated accepted row
        (999, early, ts("2023-01-01 00:00:00"), -1.0),       # period first, though every rule fails
        (1, good, ts("2025-11-03 09:00:00"), 1.0),          # drop-off before pickup
        (1, good, ts("2025-11-03 10:05:00"), float("nan")),  # NaN distance
        (999, good, ts("2025-11-03 10:05:00"), 1.0),        # unknown zone
    ])
    accepted, quarantined = split_quarantine(trips, zones, dt.datetime(2025, 11, 1), dt.datetime(2026, 2, 1))
    assert accepted.count() + quarantined.count() == trips.count()
    assert accepted.count() == 2
    assert sorted(r.reason for r in quarantined.collect()) == [
        "bad_distance", "dropoff_before_pickup", "pickup_outside_period", "unknown_pickup_zone"]
