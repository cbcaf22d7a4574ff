"""Data-quality profiles and reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewx.functions.timecols import ntz_literal
from ridewx.operators.joins import DEFAULT_BROADCAST_ROW_LIMIT, broadcast_if_small
from ridewx.operators.weather import HUMIDITY_RANGE, TEMPERATURE_RANGE
from ridewx.operators.zones import zone_keys
from ridewx.session import ensure_checkpoint_dir

_DIGEST = "_digest"


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row with, per column, the number of null values (NaN and empty strings are not null).

    A single global aggregation: each task counts its rows and only one
    partial row per task is shuffled. An empty input gives a row of zeros.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])


def duplicate_row_groups(df: DataFrame, columns: Sequence[str] | None = None, copies_col: str = "copies",
                         max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Each set of rows identical in ``columns`` (nulls equal) holding more than one row.

    Most rows are unique, so a first pass counts rows per 64-bit digest. Only rows whose digest
    repeats are then grouped by their values, which also parts different rows of one digest.
    Tasks thus hold a number for each row, not the row.
    """
    cols = list(columns) if columns is not None else df.columns
    ensure_checkpoint_dir(df.sparkSession)
    digested = df.select(*cols, F.xxhash64(*cols).alias(_DIGEST))
    repeated = digested.groupBy(_DIGEST).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(_DIGEST).checkpoint()
    return (digested.join(broadcast_if_small(repeated, max_broadcast_rows), _DIGEST, "left_semi")
            .groupBy(*cols).agg(F.count(F.lit(1)).alias(copies_col)).where(F.col(copies_col) > 1))


def _report(rows: DataFrame, columns: Sequence[str], checks: dict[str, Column]) -> DataFrame:
    """Violation counts: rows beyond the first of each set equal in ``columns``, then the rows failing each check.

    The checks need no grouping: each task counts its rows and passes on one row.
    """
    copies = duplicate_row_groups(rows, columns).agg(
        F.lit("duplicate_rows").alias("check_name"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("violations"))
    counts = rows.agg(*[F.count_if(failed).alias(name) for name, failed in checks.items()])
    pairs = ", ".join(f"'{n}', `{n}`" for n in checks)
    stacked = copies.unionByName(counts.selectExpr(f"stack({len(checks)}, {pairs}) as (check_name, violations)"))
    names = ["duplicate_rows", *checks]
    position = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("check_name"))
    return stacked.orderBy(position)


def trip_quality_report(trips: DataFrame, zones_typed: DataFrame, period_start: dt.datetime,
                        period_end: dt.datetime,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Violations of key, null and range checks on raw trips; always nine rows."""
    keys = broadcast_if_small(
        zone_keys(zones_typed).select(F.col("locationid").alias("_zk"), F.lit(True).alias("_known")),
        max_broadcast_rows)
    flagged = trips.join(keys, F.col("pulocationid") == F.col("_zk"), "left")
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    start = ntz_literal(period_start)
    end = ntz_literal(period_end)
    checks = {
        "null_passenger_count": F.col("passenger_count").isNull(),
        "null_trip_distance": F.col("trip_distance").isNull(),
        "negative_trip_distance": F.col("trip_distance") < 0,
        "negative_duration": dropoff < pickup,
        "non_positive_fare": F.col("fare_amount").isNull() | (F.col("fare_amount") <= 0),
        "negative_total": F.col("total_amount") < 0,
        "unmatched_pickup_zone": F.col("_known").isNull(),
        "pickup_outside_period": pickup.isNull() | (pickup < start) | (pickup >= end),
    }
    return _report(flagged, trips.columns, checks)


def weather_quality_report(weather: DataFrame, temperature_range=TEMPERATURE_RANGE,
                           humidity_range=HUMIDITY_RANGE) -> DataFrame:
    """Violations of key, null and range checks on the weather table; always nine rows.

    Duplicates compare every column but ``loaded_at``; a null value fails only
    its null check.
    """
    t, h, w = F.col("temperature"), F.col("humidity"), F.col("wind_speed")
    checks = {
        "null_timestamp": F.col("timestamp").isNull(),
        "null_temperature": t.isNull(),
        "null_humidity": h.isNull(),
        "null_wind_speed": w.isNull(),
        "null_condition": F.col("condition").isNull(),
        "temperature_out_of_range": (t < temperature_range[0]) | (t > temperature_range[1]),
        "humidity_out_of_range": (h < humidity_range[0]) | (h > humidity_range[1]),
        "negative_wind_speed": w < 0,
    }
    return _report(weather, [c for c in weather.columns if c != "loaded_at"], checks)


# Columns a trip file must provide, with the kind of type each must have.
REQUIRED_TRIP_COLUMNS = {
    "tpep_pickup_datetime": "timestamp",
    "tpep_dropoff_datetime": "timestamp",
    "passenger_count": "integer",
    "trip_distance": "numeric",
    "pulocationid": "integer",
    "payment_type": "integer",
    "fare_amount": "numeric",
    "tip_amount": "numeric",
    "total_amount": "numeric",
}
_ACCEPTED_TYPES = {
    "timestamp": {"timestamp", "timestamp_ntz"},
    "integer": {"tinyint", "smallint", "int", "bigint"},
    "numeric": {"tinyint", "smallint", "int", "bigint", "float", "double", "decimal"},
}


def _type_family(data_type: T.DataType) -> str:
    name = data_type.simpleString().lower()
    return "decimal" if name.startswith("decimal") else name


def _schema_rows(df: DataFrame, required: dict[str, str]) -> list[tuple]:
    found = {f.name.lower(): f.dataType for f in df.schema.fields}
    rows = []
    for column, expected in required.items():
        dtype = found.get(column.lower())
        found_name = dtype.simpleString().lower() if dtype is not None else None
        ok = dtype is not None and _type_family(dtype) in _ACCEPTED_TYPES[expected]
        rows.append((column.lower(), expected, found_name, ok))
    return rows


def schema_check(df: DataFrame, required: dict[str, str] | None = None) -> DataFrame:
    """One row per required column: expected kind, type found (null if absent) and ok.

    Reads only the schema, never the rows.
    """
    rows = _schema_rows(df, required or REQUIRED_TRIP_COLUMNS)
    return df.sparkSession.createDataFrame(
        rows, "column string, expected string, found string, ok boolean")


def require_schema(df: DataFrame, required: dict[str, str] | None = None) -> None:
    """Raise before a load when the file lacks a required column or has an unusable type."""
    bad = [(c, e, f) for c, e, f, ok in _schema_rows(df, required or REQUIRED_TRIP_COLUMNS) if not ok]
    if bad:
        raise ValueError(f"trip file schema check failed (column, expected, found): {bad}")


def preview(df: DataFrame, n: int = 10, columns: Sequence[str] | None = None,
            order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows of a projection in a repeatable order (ascending, nulls first).

    Sorting and limiting plan as a distributed top-k: each task keeps its own
    ``n`` best rows and only those reach the final merge.
    """
    cols = list(columns) if columns is not None else df.columns
    keys = list(order_by) if order_by is not None else cols
    return df.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def pickup_zone_misses(trips: DataFrame, zones_typed: DataFrame, column: str = "pulocationid",
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Zone codes of ``column`` with no lookup entry (null included) and how many trips use each.

    Trips are counted per code first, so only one row per code and task is
    shuffled and the anti join runs over distinct codes.
    """
    counts = trips.groupBy(column).agg(F.count(F.lit(1)).alias("trips"))
    keys = broadcast_if_small(zone_keys(zones_typed), max_broadcast_rows)
    return counts.join(keys, F.col(column) == F.col("locationid"), "left_anti")
