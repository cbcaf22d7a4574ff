"""Weather observations and the hourly weather dimension."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewx.functions.timecols import hour_floor_ntz, instant_to_local_ntz
from ridewx.functions.weather import (
    epoch_to_instant,
    is_single_json_object,
    json_integer,
    json_number,
    json_string,
    local_calendar,
    observation_fields,
    parse_first_document,
    parse_in_list,
    parses_as_field,
    weather_category,
)
from ridewx.schemas import DIM_WEATHER_COLUMNS, WEATHER_COLUMNS
from ridewx.session import LOCAL_TIME_ZONE

# Plausible ranges of the measures, used by the quarantine and quality checks.
TEMPERATURE_RANGE = (-60.0, 60.0)
HUMIDITY_RANGE = (0, 100)


def weather_observations(docs: DataFrame, loaded_at: dt.datetime | Column | None = None,
                         tz: str = LOCAL_TIME_ZONE, keep_source: bool | Sequence[str] = False) -> DataFrame:
    """One weather row per landed document: parse, flatten, label and add calendar fields.

    The same transform serves the stream and the batch backfill. Fields come
    from the body's first JSON document; a body that is not complete JSON
    yields a row of nulls (labelled with the default category). ``loaded_at``
    is the processing time unless a fixed value is given. With
    ``keep_source`` the ``file_name`` and ``landed_at`` of the document, or the
    columns it lists, are kept as well.
    """
    if loaded_at is None:
        loaded = F.current_timestamp()
    elif isinstance(loaded_at, Column):
        loaded = loaded_at
    else:
        loaded = F.lit(loaded_at).cast("timestamp")
    source = ["file_name", "landed_at"] if keep_source is True else list(keep_source or [])
    parsed = docs.select(*source, parse_first_document("body").alias("_doc"))
    fields = observation_fields("_doc")
    dt_ok = F.when(fields["dt"].between(-62135596800, 253402300799), fields["dt"])
    cal = local_calendar(dt_ok, tz)
    row = F.struct(
        fields["temperature"].alias("temperature"),
        fields["humidity"].alias("humidity"),
        fields["wind_speed"].alias("wind_speed"),
        fields["condition"].alias("condition"),
        epoch_to_instant(dt_ok).alias("timestamp"),
        loaded.alias("loaded_at"),
        weather_category(fields["condition"]).alias("weather_category"),
        cal["observation_hour"].alias("observation_hour"),
        cal["day_of_week"].alias("day_of_week"),
    )
    # The fields leave through a one-row generator: the optimizer cannot push a
    # later filter on them (such as a join's inferred not-null key) below it,
    # which would otherwise copy the JSON parse into every pushed predicate.
    out = parsed.select(*source, F.inline(F.array(row)))
    return out.select(*source, *WEATHER_COLUMNS)


def local_hour_start(ts, tz: str = LOCAL_TIME_ZONE) -> Column:
    """Local wall-clock hour of an instant, as ``TIMESTAMP_NTZ``."""
    return hour_floor_ntz(instant_to_local_ntz(ts, tz))


_BEST = ["timestamp", "temperature", "humidity", "wind_speed", "condition", "weather_category"]


def latest_per_hour(rows: DataFrame) -> DataFrame:
    """Keep one row per ``hour_start``: greatest timestamp, then greatest values.

    Struct ordering compares fields in order with nulls lowest, which is the
    dimension's tie rule; the aggregation combines partially on each task, so
    the shuffle carries at most one row per hour per task.
    """
    best = F.max(F.struct(*[F.col(c) for c in _BEST])).alias("_best")
    return (rows.groupBy("hour_start").agg(best)
            .select("hour_start", *[F.col(f"_best.{c}").alias(c) for c in _BEST])
            .select(*DIM_WEATHER_COLUMNS))


def dim_weather(weather: DataFrame, tz: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Hourly weather dimension: the latest observation of each local hour.

    Rows with no timestamp are ignored. Both instants of the repeated autumn
    hour fall in the same ``hour_start``.
    """
    rows = (weather.where(F.col("timestamp").isNotNull())
            .withColumn("hour_start", local_hour_start("timestamp", tz)))
    return latest_per_hour(rows)


def merge_dim_weather(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert dimension rows: per hour, keep whichever row the dimension rule prefers.

    ``updates`` may be dimension rows or a batch's own dimension; merging the
    same batch again changes nothing.
    """
    both = stored.select(*DIM_WEATHER_COLUMNS).unionByName(updates.select(*DIM_WEATHER_COLUMNS))
    return latest_per_hour(both)


def doc_quarantine_reason(in_list, as_field,
                          temperature_range=TEMPERATURE_RANGE,
                          humidity_range=HUMIDITY_RANGE) -> Column:
    """First validation rule that a parsed document breaks, or null when it is valid."""
    temp = json_number(in_list, "$[0].main.temp")
    hum = json_integer(in_list, "$[0].main.humidity")
    wind = json_number(in_list, "$[0].wind.speed")
    cond = json_string(in_list, "$[0].weather[0].main")
    ts = json_integer(in_list, "$[0].dt")
    return (F.when(~is_single_json_object(in_list, as_field), "not_json")
            .when(ts.isNull(), "bad_time")
            .when(temp.isNull() | hum.isNull() | wind.isNull(), "missing_measure")
            .when(cond.isNull(), "no_condition")
            .when((temp < temperature_range[0]) | (temp > temperature_range[1])
                  | (hum < humidity_range[0]) | (hum > humidity_range[1]) | (wind < 0),
                  "out_of_range"))


def classify_docs(docs: DataFrame) -> DataFrame:
    """Landed documents with ``reason`` (null for a valid document).

    The reason leaves through a one-row generator, so a later filter on it does not repeat the parse.
    """
    parsed = docs.select(*docs.columns, parse_in_list("body").alias("_list"), parses_as_field("body").alias("_field"))
    return parsed.select(*docs.columns, F.explode(F.array(doc_quarantine_reason("_list", "_field"))).alias("reason"))


def weather_doc_quarantine(docs: DataFrame) -> DataFrame:
    """Documents that give no valid observation: ``file_name, landed_at, reason``."""
    return (classify_docs(docs).where(F.col("reason").isNotNull())
            .select("file_name", "landed_at", "reason"))


def weather_duplicate_docs(docs: DataFrame) -> DataFrame:
    """Bodies landed more than once (byte-for-byte equal), with their file names and copies."""
    return (docs.groupBy("body")
            .agg(F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"),
                 F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("first_file", "last_file", "files", "copies"))


def weather_late_docs(docs: DataFrame, max_delay_minutes: float = 60.0) -> DataFrame:
    """Files that landed more than ``max_delay_minutes`` after their observation time."""
    obs = weather_observations(docs, loaded_at=F.lit(None).cast("timestamp"), keep_source=True)
    delay = (F.unix_micros("landed_at") - F.unix_micros("timestamp")) / F.lit(60e6)
    return (obs.where(F.col("timestamp").isNotNull())
            .select("file_name", F.col("timestamp").alias("observed_at"), "landed_at",
                    delay.alias("delay_minutes"))
            .where(F.col("delay_minutes") > max_delay_minutes))
