"""Weather parsing, the hourly dimension and the trip-weather joins, on hand-written rows.

The poll documents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from ridewx.operators.marts import trip_enriched, trip_enriched_one_weather
from ridewx.operators.weather import (
    dim_weather,
    merge_dim_weather,
    weather_doc_quarantine,
    weather_observations,
)

UTC = dt.timezone.utc
LANDED = dt.datetime(2025, 11, 5, tzinfo=UTC)


def doc(dt_value, temp=10.0, hum=50, wind=3.0, conds=("Clear",), **extra):
    d = {"main": {"temp": temp, "humidity": hum}, "wind": {"speed": wind},
         "weather": [{"id": 1, "main": c} for c in conds], "dt": dt_value, "name": "Testville"}
    d.update(extra)
    return json.dumps(d, indent=4)


def docs_df(spark, bodies):
    rows = [(f"weather_{i:04d}.json", LANDED, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")


def epoch(y, m, d, h, mi=0, s=0):
    return int(dt.datetime(y, m, d, h, mi, s, tzinfo=UTC).timestamp())


def test_fields_categories_and_strict_types(spark):
    first = json.dumps({"main": {"temp": 1.0, "humidity": 40}, "wind": {"speed": 2.0},
                        "weather": [{"main": "Drizzle"}], "dt": epoch(2025, 11, 3, 15)})
    second = json.dumps({"main": {"temp": 9.0}, "dt": 5})
    bodies = [
        doc(epoch(2025, 11, 3, 15), conds=("Rain", "Mist")),
        doc(epoch(2025, 11, 3, 15), conds=()),
        doc(epoch(2025, 11, 3, 15), conds=("clear",)),
        doc(str(epoch(2025, 11, 3, 15)), temp="12.5", hum=50.0),   # quoted numbers and a float humidity
        doc(epoch(2025, 11, 3, 15))[:40],                          # truncated file
        first + "\n" + second,                                      # two documents: the first counts
    ]
    rows = weather_observations(docs_df(spark, bodies), loaded_at=LANDED).collect()
    assert [r.condition for r in rows] == ["Rain", None, "clear", "Clear", None, "Drizzle"]
    assert [r.weather_category for r in rows] == ["Pluvieux", "Orageux", "Orageux", "Clair", "Orageux", "Pluvieux"]
    assert rows[3].timestamp is None and rows[3].temperature is None and rows[3].humidity is None
    assert rows[4].temperature is None and rows[4].timestamp is None and rows[4].observation_hour is None
    assert rows[5].temperature == 1.0 and rows[5].humidity == 40
    # 15:00 UTC on 2025-11-03 is 10:00 in New York (EST), a Monday (day 2).
    assert (rows[0].observation_hour, rows[0].day_of_week) == (10, 2)


def test_repeated_autumn_hour_maps_to_one_local_hour(spark):
    # 05:30 and 06:30 UTC on 2025-11-02 are both 01:30 local.
    bodies = [doc(epoch(2025, 11, 2, 5, 30), temp=1.0), doc(epoch(2025, 11, 2, 6, 30), temp=2.0)]
    dim = dim_weather(weather_observations(docs_df(spark, bodies))).collect()
    assert len(dim) == 1
    assert dim[0].hour_start == dt.datetime(2025, 11, 2, 1, 0) and dim[0].temperature == 2.0


def test_dimension_ties_and_merge(spark):
    t = epoch(2025, 11, 3, 15, 20)
    bodies = [doc(t, temp=5.0), doc(t, temp=7.0), doc(t, temp=None), doc(epoch(2025, 11, 3, 15, 10), temp=99.0)]
    weather = weather_observations(docs_df(spark, bodies))
    dim = dim_weather(weather).collect()
    assert len(dim) == 1 and dim[0].temperature == 7.0
    # Merging in any split, and merging again, gives the same dimension.
    w1 = weather_observations(docs_df(spark, bodies[:2]))
    w2 = weather_observations(docs_df(spark, bodies[2:]))
    merged = merge_dim_weather(dim_weather(w2), dim_weather(w1))
    again = merge_dim_weather(merged, dim_weather(w1))
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in dim]


def test_quarantine_reasons(spark):
    good = epoch(2025, 11, 3, 15)
    bodies = [
        doc(good),
        doc(good)[:30],
        doc(good) + "\n" + doc(good),
        doc(str(good)),
        doc(good, hum=55.5),
        doc(good, conds=()),
        doc(good, temp=300.0),
        doc(good, wind=-1.0),
    ]
    reasons = [r.reason for r in weather_doc_quarantine(docs_df(spark, bodies)).orderBy("file_name").collect()]
    assert reasons == ["not_json", "not_json", "bad_time", "missing_measure", "no_condition",
                       "out_of_range", "out_of_range"]


def test_hour_bucket_join_and_fan_out(spark):
    # Local 10:01 pickup; observations at local 09:59, 10:00 and 10:59 (EST is UTC-5).
    obs = [doc(epoch(2025, 11, 3, 14, 59)), doc(epoch(2025, 11, 3, 15, 0)), doc(epoch(2025, 11, 3, 15, 59))]
    weather = weather_observations(docs_df(spark, obs))
    fact = spark.createDataFrame([(dt.datetime(2025, 11, 3, 10, 1),), (dt.datetime(2025, 11, 4, 10, 1),)],
                                 "tpep_pickup_datetime timestamp_ntz")
    enriched = trip_enriched(fact, weather).collect()
    assert sorted((r.tpep_pickup_datetime.day, r.temperature is not None) for r in enriched) == [
        (3, True), (3, True), (4, False)]
    one = trip_enriched_one_weather(fact, dim_weather(weather)).collect()
    assert len(one) == 2


def test_only_a_whole_document_is_valid(spark):
    good = doc(1700000000)
    # Made-up damage around a valid document.
    bodies = [f" {good}\n", good + "]", good + "] junk", good + "}", good + "} junk", good + ",", good + " junk", f"[{good}]", "", None]
    found = {r.file_name for r in weather_doc_quarantine(docs_df(spark, bodies)).where("reason = 'not_json'").collect()}
    assert found == {f"weather_{i:04d}.json" for i in range(1, len(bodies))}


def test_a_repeated_key_keeps_the_last_value(spark):
    """Made-up bodies: complete documents with repeated keys, and a truncated one."""
    good = '{"main": {"temp": 1, "temp": 2.5, "humidity": 40}, "wind": {"speed": 3}, "weather": [{"main": "Rain"}], "dt": 5, "dt": 7}'
    bodies = [good, good + ' {"dt": 9}', good[:-1], '{"dt": 5, "dt": "7", "main": 1}']
    docs = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "file_name string, body string")
    rows = weather_observations(docs, keep_source=["file_name"]).orderBy("file_name").collect()
    found = [(r.temperature, r.humidity, r.wind_speed, r.condition, r.timestamp and r.timestamp.timestamp()) for r in rows]
    assert found == [(2.5, 40, 3.0, "Rain", 7.0)] * 2 + [(None,) * 5] * 2
