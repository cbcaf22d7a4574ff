"""Laws of the jobs that store tables: reruns replace, read-back equals, merges are idempotent."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridewx.plans import batch
from ridewx.plans import inputs as I
from ridewx.sources.tables import read_table
from tests.conftest import data_dir


def _multiset(df):
    return sorted((tuple((v is not None, str(v)) for v in r) for r in df.collect()))


def test_daily_refresh_rerun_replaces(spark, out_dir):
    tables = data_dir("sf0.001")
    first = {r.table_name: r.row_count for r in batch.daily_trip_refresh(spark, tables, out=out_dir).collect()}
    second = {r.table_name: r.row_count for r in batch.daily_trip_refresh(spark, tables, out=out_dir).collect()}
    assert first == second
    # A zone key listed twice in the lookup gives its trips two fact rows.
    assert first["fact_taxi_trips"] == I.fact(spark, tables).count() >= I.trips(spark, tables).count()
    summary = read_table(spark, f"{out_dir}/trip_summary_per_hour")
    assert summary.agg(F.sum("total_trips")).first()[0] == first["trip_enriched"]


def test_by_day_write_reads_back_the_fact(spark, out_dir):
    tables = data_dir("odd")
    per_day = batch.trip_fact_by_day_write(spark, tables, out=out_dir)
    fact = I.fact(spark, tables)
    assert per_day.agg(F.sum("rows")).first()[0] == fact.count()
    stored = spark.read.parquet(f"{out_dir}/fact_taxi_trips_by_day").drop("pickup_date")
    assert _multiset(stored.select(*fact.columns)) == _multiset(fact)


def test_month_replace_is_idempotent_and_keeps_other_months(spark, out_dir):
    tables = data_dir("odd")
    once = batch.trip_fact_month_replace(spark, tables, out=out_dir)
    n = once.count()
    # Re-applying the December-onwards load changes nothing.
    again = batch.trip_fact_month_replace(
        spark, tables, out=out_dir, loads=[(dt.datetime(2025, 12, 1), None, False)])
    assert again.count() == n == I.fact(spark, tables).count()


def test_dim_merge_twice_changes_nothing(spark, out_dir):
    tables = data_dir("sf0.001")
    merged = batch.dim_weather_merge(spark, tables, out=out_dir)
    before = _multiset(merged)
    again = batch.dim_weather_merge(spark, tables, out=out_dir)
    assert _multiset(again) == before == _multiset(I.dim(spark, tables))


def test_a_broken_merge_or_replacement_keeps_the_stored_rows(spark, out_dir):
    """The error is made up for the test."""
    tables = data_dir("odd")
    stored = _multiset(batch.dim_weather_job(spark, tables, out=out_dir))
    broken = I.dim(spark, tables).withColumn("condition", F.when(F.rand(1) >= 0, F.raise_error(F.lit("made-up crash")).cast("string")))
    for job in (batch.upsert_dim_weather, lambda _, path, rows: batch.overwrite_table(rows, path)):
        with pytest.raises(Exception, match="made-up crash"):
            job(spark, f"{out_dir}/dim_weather", broken)
        assert _multiset(batch.read_dim(spark, f"{out_dir}/dim_weather")) == stored


def test_day_partitions_are_pruned(spark, out_dir):
    tables = data_dir("sf0.001")
    batch.trip_fact_by_day_write(spark, tables, out=out_dir)
    days = batch.read_fact_days(spark, f"{out_dir}/fact_taxi_trips_by_day", dt.date(2025, 12, 1), dt.date(2025, 12, 7))
    text = days._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in text
    assert days.select("pickup_date").distinct().count() <= 7
    expected = I.fact(spark, tables).where(
        F.to_date("tpep_pickup_datetime").between(F.lit(dt.date(2025, 12, 1)), F.lit(dt.date(2025, 12, 7)))).count()
    assert days.count() == expected


def test_command_line_lists_and_runs(spark, capsys):
    from ridewx.__main__ import main
    assert main(["list"]) == 0
    assert "trip_fact_build" in capsys.readouterr().out
    assert main(["run", "busiest_hours", data_dir("sf0.001"), "--show", "3"]) == 0


def test_weather_quarantine_job_loads_only_valid_documents(spark, out_dir):
    tables = data_dir("odd")
    quarantined = batch.weather_doc_quarantine_job(spark, tables, out=out_dir)
    loaded = read_table(spark, f"{out_dir}/weather")
    assert quarantined.count() + loaded.count() == I.docs(spark, tables).count()
    assert loaded.where("timestamp is null or temperature is null").count() == 0
