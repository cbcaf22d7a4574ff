"""Stored versions, the shared weather table and the warehouse of named tables."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyarrow.parquet import ParquetFile
from pyspark.sql import functions as F

from ridewx.operators.weather import weather_observations
from ridewx.plans import batch, streams, warehouse
from ridewx.plans import inputs as I
from ridewx.schemas import WEATHER_COLUMNS, WEATHER_SCHEMA
from ridewx.sources.versions import latest_version, read_version, write_part, write_version
from ridewx.sources.warehouse import Warehouse
from tests.conftest import data_dir

NO_LOAD = [c for c in WEATHER_COLUMNS if c != "loaded_at"]


def rows(df):
    return sorted(map(str, df.collect()))


def weather_rows(df):
    return rows(df.select(*NO_LOAD))


def broken_off(df, column):
    """The rows, with an error made up for the test in place of the last values."""
    return df.withColumn(column, F.when(F.rand(1) >= 0, F.raise_error(F.lit("made-up crash")).cast("string")))


def test_a_version_that_breaks_off_changes_nothing(spark, out_dir):
    first = spark.range(5).withColumn("text", F.lit("a"))
    table = f"{out_dir}/t"
    assert latest_version(spark, table) is None
    version = write_version(first, table)
    with pytest.raises(Exception, match="made-up crash"):
        write_version(broken_off(first, "text"), table)
    assert latest_version(spark, table).endswith(version)
    for _ in range(2):
        write_part(spark.range(3).withColumn("text", F.lit("b")), version, "x")
    assert read_version(spark, version, first.schema).count() == 8
    write_version(spark.range(2).withColumn("text", F.lit("c")), table)
    assert read_version(spark, latest_version(spark, table), first.schema).count() == 2


def test_tables_are_written_in_several_tasks_per_core(spark, out_dir):
    cores = spark.sparkContext.defaultParallelism
    keys = ("spark.sql.files.minPartitionNum", "spark.sql.codegen.hugeMethodLimit")
    before = [spark.conf.get(key, None) for key in keys]
    spark.range(0, 1000, 1, 10 * cores).write.parquet(f"{out_dir}/source")
    source = spark.read.parquet(f"{out_dir}/source")
    version = write_version(source, f"{out_dir}/t")
    write_part(source, version, "x")
    for folder in (version, f"{version}/part-x"):
        written = [f for f in os.listdir(folder.removeprefix("file:")) if f.endswith(".parquet")]
        assert len(written) >= 4 * cores
    with pytest.raises(Exception, match="made-up crash"):
        write_version(broken_off(source.withColumn("text", F.lit("a")), "text"), f"{out_dir}/t")
    assert [spark.conf.get(key, None) for key in keys] == before


def test_columns_of_many_values_leave_their_dictionary_early(spark, out_dir):
    # Each value comes about ten times, so a dictionary of all 20,000 would save space.
    values = spark.range(0, 200_000, 1, 1).select((F.hash("id") % 10_000 + 0.5).alias("value"))
    version = write_version(values, f"{out_dir}/t")
    write_part(values, version, "x")
    for folder in (version, f"{version}/part-x"):
        for file in Path(folder.removeprefix("file:")).glob("*.parquet"):
            column = ParquetFile(file).metadata.row_group(0).column(0)
            assert column.dictionary_page_offset is None
            assert column.compression == "ZSTD"
    assert read_version(spark, version, values.schema).distinct().count() == values.distinct().count()


def test_batch_and_stream_share_one_weather_table(spark, out_dir):
    """Catch-up, rebuild, a new file, catch-up: each landed row stays once."""
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "weather_docs.parquet"))
    tables = f"{out_dir}/tables"
    later = docs.where("landed_at >= '2025-12-15'")
    docs.where("landed_at < '2025-12-15'").coalesce(1).write.parquet(f"{tables}/weather_docs.parquet")
    streams.weather_hourly_catchup(spark, tables, out=out_dir)
    batch.weather_batch_backfill(spark, tables, out=out_dir)
    later.coalesce(1).write.mode("append").parquet(f"{tables}/weather_docs.parquet")
    spark.catalog.clearCache()
    assert 0 < later.count() < docs.count()
    expected = weather_rows(weather_observations(docs))
    for job in (streams.weather_hourly_catchup, streams.weather_stream_resume, batch.weather_batch_backfill, streams.weather_stream_ingest):
        assert weather_rows(job(spark, tables, out=out_dir)) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_tables_equal_their_jobs(spark, out_dir, scale):
    tables = data_dir(scale)
    for _ in range(2):
        dictionary = warehouse.warehouse_publish(spark, tables, out=out_dir, database="taxi_test").collect()
    assert len(dictionary) == 81 and len({(r.table_name, r.position) for r in dictionary}) == 81
    stored = {name: spark.sql(f"SELECT * FROM taxi_test.{name}") for name in warehouse.TABLES}
    assert rows(stored["fact_taxi_trips"]) == rows(I.fact(spark, tables))
    assert weather_rows(stored["weather"]) == weather_rows(I.weather(spark, tables))
    assert rows(stored["trip_enriched"]) == rows(I.enriched(spark, tables))
    for r in dictionary:
        column = stored[r.table_name].columns[r.position - 1]
        assert column == r.column_name and dict(stored[r.table_name].dtypes)[column] == r.column_type
    for name in ("weather", "trip_summary_per_hour"):
        nulls = stored[name].select([F.count_if(F.col(c).isNull()).alias(c) for c in stored[name].columns]).first().asDict()
        assert nulls == {r.column_name: r.null_count for r in dictionary if r.table_name == name}


def test_deliveries_count_once_and_reach_earlier_trips(spark, out_dir):
    tables = data_dir("sf0.001")
    trips, zones, docs = I.trips(spark, tables), I.zones(spark, tables), I.docs(spark, tables)
    store = Warehouse(spark, out_dir, "taxi_deliveries")
    early = "tpep_pickup_datetime < timestamp_ntz'2025-12-20'"
    warehouse.add_delivery(store, "1", trips.where(early), zones, docs.limit(0))
    assert store.table("trip_enriched").where("temperature IS NOT NULL").isEmpty()
    for _ in range(2):  # the second time stands for a rerun after a crash
        warehouse.add_delivery(store, "2", trips.where(f"NOT {early}"), zones, docs)
    assert rows(store.table("fact_taxi_trips")) == rows(I.fact(spark, tables))
    assert rows(store.table("trip_enriched")) == rows(I.enriched(spark, tables))
    assert store.table("weather").columns == WEATHER_COLUMNS
    spark.sql("DROP DATABASE taxi_deliveries CASCADE")
    assert store.attach("weather", WEATHER_SCHEMA) and not store.attach("nothing", WEATHER_SCHEMA)
    assert store.table("weather").count() == docs.count()
