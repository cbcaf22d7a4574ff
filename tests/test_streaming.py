"""Weather streams over landed documents split into several files.

The documents are the small test table, written as several Parquet files so
the streams run several micro-batches.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridewx.operators.weather import dim_weather, weather_doc_quarantine, weather_observations
from ridewx.plans import inputs as I
from ridewx.plans.batch import read_dim
from ridewx.schemas import WEATHER_COLUMNS
from ridewx.sources.weather_docs import read_weather_docs, stream_weather_docs
from ridewx.streaming import weather as W
from tests.conftest import data_dir

NO_LOAD = [c for c in WEATHER_COLUMNS if c != "loaded_at"]


@pytest.fixture(scope="module")
def docs(spark):
    return read_weather_docs(spark, os.path.join(data_dir("sf0.001"), "weather_docs.parquet")).cache()


def land(docs, folder, parts, order="landed_at"):
    """Write the documents as ``parts`` files in ``folder``, one per slice of ``order``."""
    ranked = docs.withColumn("_slice", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order, "file_name")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return [f"{folder}/part{i:02d}" for i in range(1, parts + 1)]


def stream_from(spark, folder, per_trigger=1):
    return stream_weather_docs(spark, folder, "*.parquet", per_trigger)


def _sorted(tuples):
    return sorted(tuples, key=lambda t: tuple((v is not None, str(v)) for v in t))


def rows(df, cols=NO_LOAD):
    return _sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark, docs):
    root = tempfile.mkdtemp(prefix="ridewx-stream-")
    staged = land(docs, f"{root}/staged", 4)
    landing = f"{root}/landing"
    os.makedirs(landing)
    # First two files land, a run catches up, then the rest land.
    for p in staged[:2]:
        os.rename(p, f"{landing}/{os.path.basename(p)}")
    q = W.start_weather_stream(stream_weather_docs(spark, landing + "/*", "*.parquet", 1),
                               f"{root}/weather", f"{root}/ck", "available_now")
    W.run_until_caught_up(q)
    first = W.read_weather_table(spark, f"{root}/weather").count()
    for p in staged[2:]:
        os.rename(p, f"{landing}/{os.path.basename(p)}")
    for _ in range(2):  # the second run finds nothing new
        q = W.start_weather_stream(stream_weather_docs(spark, landing + "/*", "*.parquet", 1),
                                   f"{root}/weather", f"{root}/ck", "available_now")
        W.run_until_caught_up(q)
    table = W.read_weather_table(spark, f"{root}/weather")
    assert 0 < first < docs.count()
    assert rows(table) == rows(weather_observations(docs))


def test_stop_after_a_batch_then_resume(spark, docs):
    root = tempfile.mkdtemp(prefix="ridewx-stream-")
    land(docs, f"{root}/landing", 5)
    source = stream_weather_docs(spark, f"{root}/landing/*", "*.parquet", 1)
    q = W.start_weather_stream(source, f"{root}/weather", f"{root}/ck", "1 second")
    while q.lastProgress is None or q.lastProgress.get("batchId", -1) < 0:
        q.awaitTermination(0.5)
    q.stop()
    resumed = W.start_weather_stream(stream_weather_docs(spark, f"{root}/landing/*", "*.parquet", 1),
                                     f"{root}/weather", f"{root}/ck", "available_now")
    W.run_until_caught_up(resumed)
    assert rows(W.read_weather_table(spark, f"{root}/weather")) == rows(weather_observations(docs))


def test_validated_stream_splits_every_row(spark, docs):
    root = tempfile.mkdtemp(prefix="ridewx-stream-")
    land(docs, f"{root}/landing", 3)
    q = W.start_validated_stream(stream_from(spark, f"{root}/landing/*"), f"{root}/weather",
                                 f"{root}/quarantine", f"{root}/ck", "available_now")
    W.run_until_caught_up(q)
    valid = W.read_weather_table(spark, f"{root}/weather")
    bad = spark.read.parquet(f"{root}/quarantine")
    assert valid.count() + bad.count() == docs.count()
    assert _sorted(tuple(r) for r in bad.select("file_name", "reason").collect()) == _sorted(
        tuple(r) for r in weather_doc_quarantine(docs).select("file_name", "reason").collect())


def _clean(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    return str(v)


def _dedup_expected(docs):
    obs = weather_observations(docs, keep_source=True).where(F.col("timestamp").isNotNull()).toPandas()
    obs = obs.sort_values(["timestamp", "landed_at", "file_name"]).drop_duplicates("timestamp", keep="first")
    return _sorted(tuple(_clean(v) for v in r) for r in obs[NO_LOAD].itertuples(index=False))


@pytest.mark.parametrize("order", ["landed_at", "file_name"])
def test_dedup_stream_keeps_first_landed_whatever_the_split(spark, docs, order):
    root = tempfile.mkdtemp(prefix="ridewx-stream-")
    land(docs, f"{root}/landing", 4, order=order)
    q = W.start_dedup_stream(stream_from(spark, f"{root}/landing/*"), f"{root}/dedup", f"{root}/ck",
                             trigger="available_now")
    W.run_until_caught_up(q)
    got = W.read_dedup_table(spark, f"{root}/dedup").toPandas()[NO_LOAD]
    got_rows = _sorted(tuple(_clean(v) for v in r) for r in got.itertuples(index=False))
    assert got_rows == _dedup_expected(docs)


def test_dim_stream_with_late_files_equals_batch_dimension(spark, docs):
    root = tempfile.mkdtemp(prefix="ridewx-stream-")
    # Files arrive newest first, so every earlier hour is "late".
    land(docs, f"{root}/landing", 4, order=F.col("landed_at").desc())
    q = W.start_dim_stream(stream_from(spark, f"{root}/landing/*"), f"{root}/dim", f"{root}/ck", "available_now")
    W.run_until_caught_up(q)
    got = read_dim(spark, f"{root}/dim")
    expected = dim_weather(weather_observations(docs))
    assert rows(got, got.columns) == rows(expected, got.columns)


def test_polls_per_hour_stream_counts_by_local_hour(spark, docs):
    root = tempfile.mkdtemp(prefix="ridewx-stream-")
    land(docs, f"{root}/landing", 3)
    q = W.start_polls_per_hour_stream(stream_from(spark, f"{root}/landing/*"), f"{root}/polls", f"{root}/ck",
                                      trigger="available_now")
    W.run_until_caught_up(q)
    got = W.read_polls_per_hour(spark, f"{root}/polls")
    obs = weather_observations(docs).where(F.col("timestamp").isNotNull())
    from ridewx.operators.weather import local_hour_start
    expected = obs.groupBy(local_hour_start("timestamp").alias("hour_start")).count()
    assert rows(got, ["hour_start", "observations"]) == rows(expected, ["hour_start", "count"])


def test_live_mart_follows_late_files(spark, docs):
    from ridewx.operators.marts import trip_enriched_one_weather
    from ridewx.plans import inputs as I
    root = tempfile.mkdtemp(prefix="ridewx-stream-")
    land(docs, f"{root}/landing", 3, order=F.col("landed_at").desc())
    fact = I.fact(spark, data_dir("sf0.001"))
    W.store_fact_by_day(fact, f"{root}/fact_by_day")
    q = W.start_marts_stream(stream_from(spark, f"{root}/landing/*"), f"{root}/fact_by_day", f"{root}/dim",
                             f"{root}/mart", f"{root}/ck", "available_now")
    W.run_until_caught_up(q)
    got = W.read_mart(spark, f"{root}/mart")
    expected = trip_enriched_one_weather(fact, dim_weather(weather_observations(docs)))
    assert rows(got, got.columns) == rows(expected, got.columns)


def test_jdbc_batches_replace_only_their_own_rows(spark, docs, monkeypatch):
    from ridewx.sources import jdbc
    deleted, written = [], []
    monkeypatch.setattr(jdbc, "jdbc_table_exists", lambda *_: True)
    monkeypatch.setattr(jdbc, "execute_jdbc", lambda _spark, _url, statement, _properties: deleted.append(statement))
    monkeypatch.setattr(jdbc, "write_jdbc", lambda rows, *_, **__: written.extend(
        tuple(r) for r in rows.groupBy("stream", "batch_id").count().collect()))
    for checkpoint in ("/checkpoints/a", "/checkpoints/b"):
        W.jdbc_batch_writer("jdbc:none", "WEATHER", checkpoint)(docs.limit(25), 0)
    assert [(batch, n) for _, batch, n in written] == [(0, 25), (0, 25)]
    assert written[0][0] != written[1][0]
    assert deleted == [f'DELETE FROM WEATHER WHERE "stream" = \'{stream}\' AND "batch_id" = 0' for stream, _, _ in written]


def test_a_future_observation_keeps_later_files(spark, out_dir):
    """One made-up document dated 2100 must not make the files after it count as late."""
    import datetime as dt
    from pyspark.sql import functions as F
    from ridewx.streaming.weather import read_dedup_table, start_dedup_stream

    folder = f"{out_dir}/docs"
    start = dt.datetime(2025, 11, 3, 12, tzinfo=dt.timezone.utc)
    for n, seconds in enumerate([4102444800] + [int(start.timestamp()) + 3600 * i for i in range(4)]):
        body = f'{{"main": {{"temp": 1.5, "humidity": 40}}, "weather": [{{"main": "Rain"}}], "dt": {seconds}}}'
        (spark.createDataFrame([(f"weather_{n}.json", body)], "file_name string, body string")
         .select("file_name", F.timestamp_seconds(F.lit(int(start.timestamp()) + 3600 * n)).alias("landed_at"), "body")
         .coalesce(1).write.mode("append").parquet(folder))
        docs = spark.readStream.schema("file_name string, landed_at timestamp, body string").parquet(folder)
        start_dedup_stream(docs, f"{out_dir}/table", f"{out_dir}/checkpoint", trigger="available_now").awaitTermination()
    assert read_dedup_table(spark, f"{out_dir}/table").count() == 5


def test_the_live_mart_of_no_trips_is_empty(spark, docs, out_dir):
    from ridewx.plans import inputs as I
    from ridewx.plans.streams import weather_stream_to_marts
    from ridewx.schemas import ENRICHED_SCHEMA, FACT_SCHEMA
    tables = f"{out_dir}/tables"
    docs.coalesce(1).write.parquet(f"{tables}/weather_docs.parquet")
    I.trips(spark, data_dir("sf0.001")).limit(0).write.parquet(f"{tables}/trips.parquet")
    I.zones_raw(spark, data_dir("sf0.001")).write.parquet(f"{tables}/zones.parquet")
    assert [(f.name, f.dataType) for f in I.fact(spark, tables).schema] == [(f.name, f.dataType) for f in FACT_SCHEMA]
    mart = weather_stream_to_marts(spark, tables, out=f"{out_dir}/out")
    assert mart.columns == ENRICHED_SCHEMA.fieldNames() and mart.count() == 0


def test_mart_keeps_the_files_of_the_stored_fact(spark, out_dir):
    """Trips stored by day are not moved again to write the mart by day."""
    one_day = I.fact(spark, data_dir("sf0.001")).where("to_date(tpep_pickup_datetime) = '2025-12-10'")
    folder = f"{out_dir}/fact"
    one_day.withColumn("pickup_date", F.to_date("tpep_pickup_datetime")).repartition(3).write.partitionBy("pickup_date").parquet(folder)
    W.build_mart(spark, folder, f"{out_dir}/dim", f"{out_dir}/mart")
    assert len(list(Path(out_dir, "mart").glob("pickup_date=*/part-*"))) == 3
    assert W.read_mart(spark, f"{out_dir}/mart").count() == one_day.count() > 0
