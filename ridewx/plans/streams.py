"""Streaming jobs over the landed-documents table, each run until caught up.

Each job starts its stream with an ``availableNow`` trigger (process what has
landed, then stop), waits for it, and returns the table the stream
maintains. The same ``start_*`` functions run continuously when given no
trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridewx.operators.quality import require_schema
from ridewx.plans import inputs as I
from ridewx.plans.batch import read_dim
from ridewx.plans.weather_table import read_weather, start_shared_weather_stream
from ridewx.session import new_run_folder, table_path
from ridewx.sources.tables import is_directory
from ridewx.sources.weather_docs import stream_weather_docs
from ridewx.streaming import weather as W

NOW = "available_now"


def docs_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed-documents table: a folder of Parquet files, or one file in ``tables_dir``."""
    path = table_path(tables_dir, "weather_docs")
    if is_directory(spark, path):
        return stream_weather_docs(spark, path, None, max_files_per_trigger)
    return stream_weather_docs(spark, os.path.dirname(path), os.path.basename(path), max_files_per_trigger)


def _keep_weather(spark: SparkSession, tables_dir: str, out: str, runs: int = 1, max_files: int | None = None) -> DataFrame:
    """Run the weather stream on its checkpoint until caught up, ``runs`` times, and return its table."""
    for _ in range(runs):
        W.run_until_caught_up(start_shared_weather_stream(
            docs_stream(spark, tables_dir, max_files), lambda: I.docs(spark, tables_dir), f"{out}/weather",
            f"{out}/_checkpoints/weather", available_now=True))
    return read_weather(spark, f"{out}/weather")


def weather_stream_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream landed poll files into the weather table (checkpointed, exactly once)."""
    return _keep_weather(spark, tables_dir, out or new_run_folder(spark, "weather_stream_ingest"))


def weather_stream_resume(spark: SparkSession, tables_dir: str, out: str | None = None,
                          restarts: int = 2) -> DataFrame:
    """Stop and restart the weather stream on one checkpoint; rows are neither lost nor doubled."""
    return _keep_weather(spark, tables_dir, out or new_run_folder(spark, "weather_stream_resume"), restarts, max_files=1)


def weather_hourly_catchup(spark: SparkSession, tables_dir: str, out: str | None = None,
                           runs: int = 2) -> DataFrame:
    """Scheduled runs: each processes every file landed since the previous run, then stops.

    A rebuild of the same table between runs is taken into account.
    """
    return _keep_weather(spark, tables_dir, out or new_run_folder(spark, "weather_hourly_catchup"), runs)


def weather_stream_validated(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream that appends valid observations and quarantines failing files with the reason."""
    out = out or new_run_folder(spark, "weather_stream_validated")
    W.run_until_caught_up(W.start_validated_stream(docs_stream(spark, tables_dir), f"{out}/weather",
                                                   f"{out}/weather_quarantine",
                                                   f"{out}/_checkpoints/validated", NOW))
    return W.read_weather_table(spark, f"{out}/weather")


def weather_stream_dedup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream keeping one row per observation time, from the first-landed file."""
    out = out or new_run_folder(spark, "weather_stream_dedup")
    W.run_until_caught_up(W.start_dedup_stream(docs_stream(spark, tables_dir), f"{out}/weather_dedup",
                                               f"{out}/_checkpoints/dedup", trigger=NOW))
    return W.read_dedup_table(spark, f"{out}/weather_dedup")


def weather_stream_dim(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream that keeps the stored hourly weather dimension current."""
    out = out or new_run_folder(spark, "weather_stream_dim")
    W.run_until_caught_up(W.start_dim_stream(docs_stream(spark, tables_dir), f"{out}/dim_weather",
                                             f"{out}/_checkpoints/dim", NOW))
    return read_dim(spark, f"{out}/dim_weather")


def weather_polls_per_hour_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Streaming monitor of observations per local hour."""
    out = out or new_run_folder(spark, "weather_polls_per_hour")
    W.run_until_caught_up(W.start_polls_per_hour_stream(docs_stream(spark, tables_dir), f"{out}/polls",
                                                        f"{out}/_checkpoints/polls", trigger=NOW))
    return W.read_polls_per_hour(spark, f"{out}/polls")


def weather_stream_to_marts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Keep the one-weather-per-trip mart current for the stored fact as weather streams in."""
    out = out or new_run_folder(spark, "weather_stream_to_marts")
    fact_by_day, dim, mart = f"{out}/fact_by_day", f"{out}/dim_weather", f"{out}/trip_enriched_one_weather"
    require_schema(I.trips(spark, tables_dir))
    W.build_fact_by_day(I.trips(spark, tables_dir), I.zones(spark, tables_dir), fact_by_day)
    W.run_until_caught_up(W.start_marts_stream(docs_stream(spark, tables_dir), fact_by_day, dim, mart,
                                               f"{out}/_checkpoints/marts", NOW))
    W.ensure_mart(spark, fact_by_day, dim, mart)
    return W.read_mart(spark, mart)
