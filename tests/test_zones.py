"""Zone lookups that list a key twice."""

from ridewx.operators.fact import attach_pickup_zone
from ridewx.operators.zones import one_zone_per_key


def test_a_repeated_zone_key_counts_a_trip_once(spark):
    zones = spark.createDataFrame([(1, "B", "Old name"), (1, "B", "New name"), (2, None, "C"), (None, "borough", "zone")],
                                  "locationid int, borough string, zone string")
    trips = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "pulocationid int")
    found = attach_pickup_zone(trips, one_zone_per_key(zones)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (1, "B", "New name"), (1, "B", "New name"), (2, None, "C"), (3, None, None), (None, None, None)]))
