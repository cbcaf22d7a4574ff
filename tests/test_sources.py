"""Readers: raw poll files, the zone CSV and path-based tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ridewx.operators.weather import weather_observations
from ridewx.operators.zones import normalize_zone_key
from ridewx.sources.tables import merge_into_partitions, read_table, replace_partitions
from ridewx.sources.trips import read_trip_files
from ridewx.sources.weather_docs import read_landed_json_files, read_weather_docs, stream_landed_json_files
from ridewx.sources.zones import read_zones
from ridewx.streaming import weather as W
from tests.conftest import data_dir

COLS = ["temperature", "humidity", "wind_speed", "condition", "timestamp", "weather_category",
        "observation_hour", "day_of_week"]


def _sorted_rows(df, cols):
    return sorted((tuple((v is not None, str(v)) for v in r) for r in df.select(*cols).collect()))


def test_raw_json_files_read_like_the_documents_table(spark, tmp_path):
    docs = read_weather_docs(spark, os.path.join(data_dir("sf0.001"), "weather_docs.parquet"))
    sample = docs.dropDuplicates(["file_name"]).orderBy("file_name").limit(60).collect()
    folder = tmp_path / "landing"
    folder.mkdir()
    for r in sample:
        (folder / r.file_name).write_text(r.body, encoding="utf-8")
    raw = read_landed_json_files(spark, str(folder))
    assert raw.count() == len(sample)
    assert set(r.file_name for r in raw.collect()) == {r.file_name for r in sample}
    expected = spark.createDataFrame([(r.file_name, r.landed_at, r.body) for r in sample],
                                     "file_name string, landed_at timestamp, body string")
    assert _sorted_rows(weather_observations(raw), COLS) == _sorted_rows(weather_observations(expected), COLS)
    # The same folder as a stream.
    out = tmp_path / "weather"
    q = W.start_weather_stream(stream_landed_json_files(spark, str(folder)), str(out), str(tmp_path / "ck"),
                               "available_now")
    W.run_until_caught_up(q)
    assert W.read_weather_table(spark, str(out)).count() == len(sample)


def test_zone_csv_keeps_lines_as_written(spark, tmp_path):
    # Lookup lines made up for the test: a padded key, a repeated header, a repeated key.
    lines = ["LocationID,Borough,Zone,service_zone", "1,Avermont,Farrow Field,Airport",
             '" 7",Avermont ,Dunwick,Core Zone', "LocationID,Borough,Zone,service_zone",
             "103,Calder,Salwell,Core Zone", "103,Calder,Isle of Tern,Core Zone", "264,Unknown,,N/A"]
    path = tmp_path / "zones.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    raw = read_zones(spark, str(path))
    rows = [tuple(r) for r in raw.collect()]
    assert rows[1] == (" 7", "Avermont ", "Dunwick", "Core Zone")
    assert rows[2] == ("LocationID", "Borough", "Zone", "service_zone")
    keys = [r.locationid for r in normalize_zone_key(raw).collect()]
    assert keys == [1, 7, None, 103, 103, 264]


def test_partition_merge_rewrites_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "k int, v int, p string"
    replace_partitions(spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], schema), path, ["p"])

    def merge(stored, updates):
        kept = stored.join(updates.select("k"), "k", "left_anti")
        return kept.unionByName(updates)

    merge_into_partitions(spark, path, spark.createDataFrame([(2, 5, "b"), (3, 1, "c")], schema), "p",
                          merge, spark.createDataFrame([], schema).schema)
    got = sorted(tuple(r) for r in read_table(spark, path).select("k", "v", "p").collect())
    assert got == [(1, 1, "a"), (2, 5, "b"), (3, 1, "c")]
    assert read_table(spark, path).where(F.col("p") == "a").count() == 1


def test_fact_from_a_zone_csv_equals_fact_from_the_parquet_lookup(spark, tmp_path):
    import csv

    from ridewx.plans import inputs as I
    tables = data_dir("sf0.001")
    folder = tmp_path / "tables"
    folder.mkdir()
    I.trips(spark, tables).coalesce(1).write.parquet(str(folder / "trips.parquet"))
    zones = I.zones_raw(spark, tables).collect()
    with open(folder / "zones.csv", "w", newline="", encoding="utf-8") as fh:
        writer = csv.writer(fh)
        writer.writerow(["LocationID", "Borough", "Zone", "service_zone"])
        for z in zones:
            writer.writerow([z.locationid, z.borough, z.zone, z.service_zone])
    from_csv = I.fact(spark, str(folder))
    from_parquet = I.fact(spark, tables)
    assert _sorted_rows(from_csv, from_csv.columns) == _sorted_rows(from_parquet, from_parquet.columns)


def test_a_trip_file_of_several_parts_keeps_its_name(spark, tmp_path):
    trips = spark.range(6).selectExpr("cast(id AS double) AS passenger_count", "1.5 AS Airport_fee")
    trips.repartition(3).write.parquet(str(tmp_path / "trips_2025-11.parquet"))
    trips.coalesce(1).write.parquet(str(tmp_path / "written"))
    next((tmp_path / "written").glob("part-*")).rename(tmp_path / "trips_2025-12.parquet")
    read = read_trip_files(spark, str(tmp_path))
    counts = {r.source_file: (r["count"], r.people) for r in
              read.groupBy("source_file").agg(F.count("airport_fee").alias("count"), F.sum("passenger_count").alias("people")).collect()}
    assert counts == {"trips_2025-11.parquet": (6, 15), "trips_2025-12.parquet": (6, 15)}
