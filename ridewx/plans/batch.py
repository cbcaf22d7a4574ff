"""Batch jobs that store tables: the trip fact, zones, weather, the dimension and the marts.

Each job writes under ``out`` (default: a fresh folder under the shared
storage root) and returns what it stored, read back from storage. A failed
write raises, so later steps of a job never run on a stale table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewx.functions.timecols import month_start_ntz, ntz_literal
from ridewx.operators.fact import build_trip_fact, split_quarantine
from ridewx.operators.quality import require_schema
from ridewx.operators.marts import high_value_customers, trip_enriched, trip_summary_per_hour
from ridewx.operators.weather import classify_docs, dim_weather, merge_dim_weather, weather_observations
from ridewx.plans import inputs as I
from ridewx.plans.weather_table import catch_up_weather_table, read_weather, rebuild_weather_table
from ridewx.schemas import DIM_WEATHER_SCHEMA
from ridewx.session import new_run_folder
from ridewx.sources.tables import overwrite_table, read_table, replace_partitions
from ridewx.sources.trips import read_trip_files

FACT_TABLE = "fact_taxi_trips"
WEATHER_TABLE = "weather"
MART_TABLES = ("trip_enriched", "trip_summary_per_hour", "high_value_customers")


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out or new_run_folder(spark, job)


def store_trip_fact(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Check the trip file's schema, build the fact and replace the stored fact table."""
    require_schema(I.trips(spark, tables_dir))
    return overwrite_table(I.fact(spark, tables_dir), f"{out}/{FACT_TABLE}")


def trip_fact_build(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Daily batch: raw trips plus pickup zones and six features, stored as the fact table."""
    out = _out(spark, out, "trip_fact_build")
    return spark.read.parquet(store_trip_fact(spark, tables_dir, out))


def load_trip_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Store a folder of monthly trip files as one table with one schema, replaced on each run."""
    return read_table(spark, overwrite_table(read_trip_files(spark, folder), table))


def zone_lookup_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Type the zone lookup (integer key) and store it for the trip batch."""
    out = _out(spark, out, "zone_lookup_load")
    return spark.read.parquet(overwrite_table(I.zones(spark, tables_dir), f"{out}/zones"))


def trip_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine trips breaking a rule (with the reason) and build the fact from the rest.

    Writes the quarantine side table and the fact of accepted rows; returns
    the quarantined rows as stored.
    """
    out = _out(spark, out, "trip_quarantine")
    require_schema(I.trips(spark, tables_dir))
    zones = I.zones(spark, tables_dir)
    accepted, quarantined = split_quarantine(I.trips(spark, tables_dir), zones,
                                             I.PERIOD_START, I.PERIOD_END)
    q_path = overwrite_table(quarantined, f"{out}/trip_quarantine")
    overwrite_table(build_trip_fact(accepted, zones), f"{out}/{FACT_TABLE}")
    return spark.read.parquet(q_path)


def _with_pickup_date(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))


def trip_fact_by_day_write(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the fact partitioned by pickup date; report rows stored per partition."""
    out = _out(spark, out, "trip_fact_by_day_write")
    require_schema(I.trips(spark, tables_dir))
    fact = _with_pickup_date(I.fact(spark, tables_dir))
    path = overwrite_table(fact, f"{out}/{FACT_TABLE}_by_day", ["pickup_date"])
    stored = spark.read.schema(fact.schema).parquet(path)
    return stored.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("rows"))


def replace_fact_months(spark: SparkSession, load: DataFrame, zones: DataFrame, path: str) -> str:
    """Enrich one monthly load and replace, in the stored fact, every pickup month it holds."""
    fact = build_trip_fact(load, zones).withColumn(
        "pickup_month", F.date_format(month_start_ntz("tpep_pickup_datetime"), "yyyy-MM"))
    return replace_partitions(fact, path, ["pickup_month"])


def trip_fact_month_replace(spark: SparkSession, tables_dir: str, out: str | None = None,
                            loads: list[tuple[dt.datetime | None, dt.datetime | None, bool]] | None = None
                            ) -> DataFrame:
    """Apply monthly loads that replace whole pickup months of the stored fact.

    ``loads`` lists ``(from, until, include_null)`` pickup windows cut from the
    trips; each load replaces only the months present in it, so a corrected
    redelivery of a month never doubles its rows. The default sequence is
    everything before December 2025 (and undated pickups), then December,
    then December redelivered together with January.
    """
    out = _out(spark, out, "trip_fact_month_replace")
    path = f"{out}/{FACT_TABLE}_by_month"
    trips, zones = I.trips(spark, tables_dir), I.zones(spark, tables_dir)
    require_schema(trips)
    dec, jan = dt.datetime(2025, 12, 1), dt.datetime(2026, 1, 1)
    loads = loads or [(None, dec, True), (dec, jan, False), (dec, None, False)]
    pickup = F.col("tpep_pickup_datetime")
    for start, end, include_null in loads:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (pickup >= ntz_literal(start))
        if end is not None:
            cond = cond & (pickup < ntz_literal(end))
        cond = F.coalesce(cond, F.lit(False))
        if include_null:
            cond = cond | pickup.isNull()
        replace_fact_months(spark, trips.where(cond), zones, path)
    schema = T.StructType([*build_trip_fact(trips, zones).schema.fields, T.StructField("pickup_month", T.StringType())])
    return read_table(spark, path, schema).drop("pickup_month")


def weather_batch_backfill(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rebuild the weather table in one batch from every landed poll file.

    Streams and catch-up runs can go on with the same table afterwards.
    """
    table = f"{_out(spark, out, 'weather_batch_backfill')}/{WEATHER_TABLE}"
    rebuild_weather_table(I.docs(spark, tables_dir), table)
    return read_weather(spark, table)


def dim_weather_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build and store the hourly weather dimension, replaced on each run."""
    out = _out(spark, out, "dim_weather")
    return spark.read.parquet(overwrite_table(I.dim(spark, tables_dir), f"{out}/dim_weather"))


def upsert_dim_weather(spark: SparkSession, path: str, batch_dim: DataFrame) -> str:
    """Merge dimension rows into the stored dimension.

    A dimension holds one row an hour, so it is rewritten whole; a merge that breaks off loses nothing.
    """
    return overwrite_table(merge_dim_weather(read_dim(spark, path), batch_dim), path)


def read_dim(spark: SparkSession, path: str) -> DataFrame:
    """The stored dimension (empty if not stored yet)."""
    return read_table(spark, path, DIM_WEATHER_SCHEMA)


def dim_weather_merge(spark: SparkSession, tables_dir: str, out: str | None = None,
                      split_at: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
                      ) -> DataFrame:
    """Upsert weather batches into the stored dimension: files landed before, then after, ``split_at``."""
    out = _out(spark, out, "dim_weather_merge")
    path = f"{out}/dim_weather"
    docs = I.docs(spark, tables_dir)
    cut = F.lit(split_at).cast("timestamp")
    for batch in (docs.where(F.col("landed_at") < cut), docs.where(~(F.col("landed_at") < cut))):
        upsert_dim_weather(spark, path, dim_weather(weather_observations(batch)))
    return read_dim(spark, path)


def refresh_marts(spark: SparkSession, fact_path: str, weather_table: str, out: str) -> DataFrame:
    """Rebuild the three marts from the stored fact and weather tables.

    ``trip_enriched`` is stored first and the two aggregates read the stored
    copy, so the fact-weather join runs once per refresh.
    """
    fact = spark.read.parquet(fact_path)
    weather = read_weather(spark, weather_table)
    enriched_path = overwrite_table(trip_enriched(fact, weather), f"{out}/trip_enriched")
    stored = spark.read.parquet(enriched_path)
    overwrite_table(trip_summary_per_hour(stored), f"{out}/trip_summary_per_hour")
    overwrite_table(high_value_customers(stored), f"{out}/high_value_customers")
    return table_counts(spark, out, MART_TABLES)


def table_counts(spark: SparkSession, out: str, names) -> DataFrame:
    """``table_name, row_count`` of stored tables (counts come from Parquet footers)."""
    counts = [(name, read_table(spark, f"{out}/{name}").count()) for name in names]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def marts_refresh(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the fact and weather tables, then rebuild the three marts from them."""
    out = _out(spark, out, "marts_refresh")
    fact_path = store_trip_fact(spark, tables_dir, out)
    weather_table = f"{out}/{WEATHER_TABLE}"
    rebuild_weather_table(I.docs(spark, tables_dir), weather_table)
    return refresh_marts(spark, fact_path, weather_table, out)


def daily_trip_refresh(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Daily entry point: store the fact, then rebuild the marts from it and the weather table.

    The stored weather table only takes in what landed since the last run.
    A failed fact write raises before any mart is touched; a rerun replaces
    every table.
    """
    out = _out(spark, out, "daily_trip_refresh")
    fact_path = store_trip_fact(spark, tables_dir, out)
    weather_table = f"{out}/{WEATHER_TABLE}"
    catch_up_weather_table(I.docs(spark, tables_dir), weather_table)
    refresh_marts(spark, fact_path, weather_table, out)
    return table_counts(spark, out, (FACT_TABLE, *MART_TABLES))


def trip_enriched_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the trip and weather mart (every weather row of the pickup hour)."""
    out = _out(spark, out, "trip_enriched")
    return spark.read.parquet(overwrite_table(I.enriched(spark, tables_dir), f"{out}/trip_enriched"))


def trip_summary_per_hour_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the hourly trip summary by weather category."""
    out = _out(spark, out, "trip_summary_per_hour")
    return spark.read.parquet(overwrite_table(trip_summary_per_hour(I.enriched(spark, tables_dir)),
                                              f"{out}/trip_summary_per_hour"))


def high_value_customers_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the high-value passenger-count groups."""
    out = _out(spark, out, "high_value_customers")
    return spark.read.parquet(overwrite_table(high_value_customers(I.enriched(spark, tables_dir)),
                                              f"{out}/high_value_customers"))


def read_fact_days(spark: SparkSession, path: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Read the date-partitioned fact for [first_day, last_day]; only those folders are listed and read."""
    return spark.read.parquet(path).where(F.col("pickup_date").between(F.lit(first_day), F.lit(last_day)))


def weather_doc_quarantine_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                               loaded_at=None) -> DataFrame:
    """Validate landed documents: quarantine failing files with the reason, load the rest.

    Writes the quarantine side table and the weather table of valid
    documents; returns the quarantined files as stored.
    """
    out = _out(spark, out, "weather_doc_quarantine")
    classified = classify_docs(I.docs(spark, tables_dir))
    bad = classified.where(F.col("reason").isNotNull()).select("file_name", "landed_at", "reason")
    q_path = overwrite_table(bad, f"{out}/weather_quarantine")
    good = weather_observations(classified.where(F.col("reason").isNull()), loaded_at=loaded_at)
    overwrite_table(good, f"{out}/{WEATHER_TABLE}")
    return spark.read.parquet(q_path)
