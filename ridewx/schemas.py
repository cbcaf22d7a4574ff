"""Declared schemas and column lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip columns, in file order, with the types the jobs rely on.
TRIP_SCHEMA = T.StructType([
    T.StructField("vendorid", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("ratecodeid", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pulocationid", T.IntegerType()),
    T.StructField("dolocationid", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("cbd_congestion_fee", T.DoubleType()),
])
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
# Trip columns whose values are codes, not amounts.
TRIP_CODES = ("vendorid", "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type")

# The zone lookup file: every field is text as written in the CSV.
ZONE_CSV_SCHEMA = T.StructType([
    T.StructField("locationid", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])
ZONE_ATTRIBUTES = ["borough", "zone", "service_zone"]

# The six derived trip features, in the order they are appended to the fact.
TRIP_FEATURES = [
    "distance_band", "duration_minutes", "tip_percentage",
    "pickup_hour_of_day", "pickup_weekday", "payment_label",
]
FACT_COLUMNS = TRIP_COLUMNS + ZONE_ATTRIBUTES + TRIP_FEATURES
_FEATURE_TYPES = [T.StringType(), T.DoubleType(), T.DoubleType(), T.IntegerType(), T.StringType(), T.StringType()]
FACT_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, *[T.StructField(c, T.StringType()) for c in ZONE_ATTRIBUTES],
                            *[T.StructField(c, t) for c, t in zip(TRIP_FEATURES, _FEATURE_TYPES)]])

# One landed weather poll file: its name, when it landed and its text.
LANDED_DOC_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# The weather table written by the stream and the batch backfill.
WEATHER_SCHEMA = T.StructType([
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("condition", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("weather_category", T.StringType()),
    T.StructField("observation_hour", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
])
WEATHER_COLUMNS = [f.name for f in WEATHER_SCHEMA.fields]

# The hourly weather dimension: one observation per local hour.
DIM_WEATHER_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("condition", T.StringType()),
    T.StructField("weather_category", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])
DIM_WEATHER_COLUMNS = [f.name for f in DIM_WEATHER_SCHEMA.fields]

# Weather columns a trip mart row carries.
MART_WEATHER_COLUMNS = ["temperature", "humidity", "wind_speed", "condition", "weather_category"]
ENRICHED_COLUMNS = FACT_COLUMNS + MART_WEATHER_COLUMNS
ENRICHED_SCHEMA = T.StructType([*FACT_SCHEMA.fields, *[f for f in WEATHER_SCHEMA.fields if f.name in MART_WEATHER_COLUMNS]])
