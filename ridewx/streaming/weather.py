"""Weather streams: ingest, validation, de-duplication, the live dimension and monitors.

All streams read landed documents (``file_name, landed_at, body``) and share
the batch transform of ``operators.weather``. Delivery is exactly-once:

* Appends use Spark's file sink, which records each micro-batch's files in
  its own log; a batch cut off mid-write is redone on restart and readers
  never see its partial files.
* ``foreachBatch`` sinks overwrite the partition of their ``batch_id`` (or
  merge by key), so replaying a batch after a failure rewrites the same rows.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridewx.functions.timecols import epoch_seconds_to_utc_ntz
from ridewx.operators.fact import build_trip_fact
from ridewx.operators.marts import trip_enriched_one_weather
from ridewx.operators.weather import (
    classify_docs,
    dim_weather,
    local_hour_start,
    weather_observations,
)
from ridewx.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA, FACT_SCHEMA, WEATHER_COLUMNS, WEATHER_SCHEMA
from ridewx.session import LOCAL_TIME_ZONE
from ridewx.sources.tables import (
    merge_into_partitions,
    overwrite_gathered,
    overwrite_table,
    read_table,
    replace_partitions,
    table_exists,
)


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions.

    A stateful query keeps the shuffle width it was first started with for
    its whole life; a stream of a few documents an hour needs only a few
    state partitions, and each one costs a commit per micro-batch.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if n:
        spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _trigger(writer, trigger: str | None):
    """``available_now`` processes what has landed and stops; ``None`` runs until stopped."""
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def start_weather_stream(docs_stream: DataFrame, table: str, checkpoint: str,
                         trigger: str | None = None, tz: str = LOCAL_TIME_ZONE) -> StreamingQuery:
    """Append one weather row per landed document to the Parquet table at ``table``.

    Restarting on the same ``checkpoint`` resumes after the last committed
    micro-batch: no file is processed twice and none is skipped.
    """
    rows = weather_observations(docs_stream, tz=tz)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start(table)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` run to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream_id(checkpoint: str) -> str:
    """Name of the stream that keeps this checkpoint; batch ids are unique only within it."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:16]


def jdbc_batch_writer(url: str, table: str, checkpoint: str, properties: dict | None = None,
                      tz: str = LOCAL_TIME_ZONE):
    """A ``foreachBatch`` function appending weather rows to a JDBC table exactly once.

    Rows carry their ``stream`` (a hash of the checkpoint folder) and ``batch_id``. Each call
    first deletes any rows of its own batch (left by an attempt that failed after writing)
    and then appends, so replaying a micro-batch never duplicates rows, and a stream with a
    new checkpoint leaves earlier rows alone.
    """
    stream = _stream_id(checkpoint)
    from ridewx.sources.jdbc import execute_jdbc, jdbc_table_exists, write_jdbc

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = weather_observations(batch, tz=tz).withColumns(
            {"stream": F.lit(stream), "batch_id": F.lit(batch_id).cast("bigint")})
        if jdbc_table_exists(spark, url, table, properties):
            # Spark's JDBC writer creates quoted column names, so quote it the same way.
            execute_jdbc(spark, url, f'DELETE FROM {table} WHERE "stream" = \'{stream}\' AND "batch_id" = {int(batch_id)}',
                         properties)
        write_jdbc(rows, url, table, mode="append", properties=properties)

    return write_batch


def start_weather_stream_jdbc(docs_stream: DataFrame, url: str, table: str, checkpoint: str,
                              properties: dict | None = None, trigger: str | None = None,
                              tz: str = LOCAL_TIME_ZONE) -> StreamingQuery:
    """Append weather rows to a JDBC table, exactly once per micro-batch (see ``jdbc_batch_writer``)."""
    writer = (docs_stream.writeStream.foreachBatch(jdbc_batch_writer(url, table, checkpoint, properties, tz))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def read_weather_table(spark: SparkSession, table: str) -> DataFrame:
    """Rows committed by the stream's file sink (partial files of failed batches excluded)."""
    return read_table(spark, table, WEATHER_SCHEMA).select(*WEATHER_COLUMNS)


def start_validated_stream(docs_stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                           trigger: str | None = None, tz: str = LOCAL_TIME_ZONE) -> StreamingQuery:
    """Append valid observations to ``table`` and failing files, with the reason, to ``quarantine``.

    Both outputs are partitioned by the stream (a hash of its checkpoint folder) and
    ``batch_id``. Each micro-batch overwrites its own partition, so a replayed batch replaces
    its rows, and a stream with a new checkpoint leaves earlier rows alone.
    """
    stream = _stream_id(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_docs(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        classified = classified.checkpoint(eager=True)
        bad = classified.where(F.col("reason").isNotNull()).select("file_name", "landed_at", "reason", "batch_id")
        good = weather_observations(classified.where(F.col("reason").isNull()), tz=tz).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint"))
        replace_partitions(bad.withColumn("stream", F.lit(stream)), quarantine, ["stream", "batch_id"])
        replace_partitions(good.withColumn("stream", F.lit(stream)), table, ["stream", "batch_id"])

    writer = docs_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def _clocked(observations: DataFrame) -> DataFrame:
    """Observations with a time, and the clock that moves the watermark.

    An observation dated after its file landed must not make later files count
    as late, so the clock never runs ahead of the landing time.
    """
    return (observations.where(F.col("timestamp").isNotNull())
            .withColumn("clock", F.least("timestamp", "landed_at")))


def start_dedup_stream(docs_stream: DataFrame, table: str, checkpoint: str,
                       max_lateness: str = "7 days", trigger: str | None = None,
                       tz: str = LOCAL_TIME_ZONE, state_partitions: int | None = 4) -> StreamingQuery:
    """Keep one weather row per observation time, from the file that landed first.

    A streaming aggregation per ``timestamp`` keeps the row with the smallest
    ``(landed_at, file_name)``; the watermark drops an observation's state
    once ``max_lateness`` has passed, bounding state. Each micro-batch's
    updated keys are merged into the table (partitioned by observation date),
    so the final table does not depend on how files were split into batches.
    """
    obs = _clocked(weather_observations(docs_stream, tz=tz, keep_source=True))
    first = F.min(F.struct("landed_at", "file_name", *WEATHER_COLUMNS)).alias("_first")
    best = (obs.withWatermark("clock", max_lateness).groupBy("clock", "timestamp").agg(first)
            .select(*[F.col(f"_first.{c}").alias(c) for c in WEATHER_COLUMNS], "_first.landed_at",
                    "_first.file_name"))

    schema = T.StructType([*WEATHER_SCHEMA.fields, T.StructField("landed_at_", T.TimestampType()),
                           T.StructField("file_name", T.StringType()), T.StructField("obs_date", T.DateType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        updates = (batch.withColumnRenamed("landed_at", "landed_at_")
                   .withColumn("obs_date", F.to_date(epoch_seconds_to_utc_ntz(F.unix_seconds("timestamp")))))
        # Materialise the batch once: every later step reads this copy instead
        # of re-running the stateful aggregation.
        updates = updates.select(*schema.fieldNames()).checkpoint(eager=True)

        def merge(stored: DataFrame, upd: DataFrame) -> DataFrame:
            both = stored.unionByName(upd)
            key = F.struct("landed_at_", "file_name", *[c for c in WEATHER_COLUMNS if c != "timestamp"])
            return (both.groupBy("timestamp", "obs_date").agg(F.min(key).alias("_k"))
                    .select("timestamp", "obs_date", "_k.*").select(*schema.fieldNames()))
        merge_into_partitions(batch.sparkSession, table, updates, "obs_date", merge, schema)

    writer = (best.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    with _state_partitions(docs_stream.sparkSession, state_partitions):
        return _trigger(writer, trigger).start()


def read_dedup_table(spark: SparkSession, table: str) -> DataFrame:
    """The de-duplicated weather rows, in weather table columns."""
    return read_weather_table(spark, table)


def start_dim_stream(docs_stream: DataFrame, dim_table: str, checkpoint: str,
                     trigger: str | None = None, tz: str = LOCAL_TIME_ZONE,
                     on_update=None) -> StreamingQuery:
    """Keep the stored hourly dimension current as poll files stream in.

    Each micro-batch reduces its rows to one per hour and merges them into
    the stored dimension by the dimension rule, so a late file can replace
    an hour's row and the result does not depend on landing order.
    ``on_update(batch_dim, batch_id)`` runs after each merge.
    """
    from ridewx.plans.batch import upsert_dim_weather

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_dim = dim_weather(weather_observations(batch, tz=tz), tz=tz).checkpoint(eager=True)
        upsert_dim_weather(batch.sparkSession, dim_table, batch_dim)
        if on_update is not None:
            on_update(batch_dim, batch_id)

    writer = docs_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_polls_per_hour_stream(docs_stream: DataFrame, table: str, checkpoint: str,
                                max_lateness: str = "7 days", trigger: str | None = None,
                                tz: str = LOCAL_TIME_ZONE, state_partitions: int | None = 4) -> StreamingQuery:
    """Count observations per local hour by observation time, for spotting missing polls.

    Counts are kept per UTC hour window with a watermark bounding state to
    ``max_lateness``; each micro-batch's updated windows replace their stored
    counts. Read with ``read_polls_per_hour``, which folds the two UTC hours
    of a repeated autumn hour into one local hour.
    """
    obs = _clocked(weather_observations(docs_stream, tz=tz, keep_source=True))
    counts = (obs.withWatermark("clock", max_lateness)
              .groupBy(F.window("clock", "1 hour"), local_hour_start("timestamp", tz).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("observations"))
              .select(F.col("window.start").alias("window_start"), "hour_start", "observations"))
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("hour_start", T.TimestampNTZType()),
                           T.StructField("observations", T.LongType()),
                           T.StructField("hour_date", T.DateType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("hour_date", F.to_date("hour_start")).checkpoint(eager=True)

        def merge(stored: DataFrame, upd: DataFrame) -> DataFrame:
            kept = stored.join(upd.select("window_start", "hour_start"), ["window_start", "hour_start"], "left_anti")
            return kept.unionByName(upd.select(*schema.fieldNames()))
        merge_into_partitions(batch.sparkSession, table, updates, "hour_date", merge, schema)

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    with _state_partitions(docs_stream.sparkSession, state_partitions):
        return _trigger(writer, trigger).start()


def read_polls_per_hour(spark: SparkSession, table: str) -> DataFrame:
    """Observations per local hour, folding the two UTC hours of a repeated autumn hour."""
    counts = read_table(spark, table, "hour_start timestamp_ntz, observations bigint")
    return (counts.groupBy("hour_start")
            .agg(F.sum("observations").cast("bigint").alias("observations")))


def start_marts_stream(docs_stream: DataFrame, fact_by_day: str, dim_table: str, mart_table: str,
                       checkpoint: str, trigger: str | None = None,
                       tz: str = LOCAL_TIME_ZONE) -> StreamingQuery:
    """Keep the one-weather-per-trip mart current as weather streams in.

    The fact is stored partitioned by ``pickup_date``. The first micro-batch
    builds the whole mart from the fact and the dimension; after that, each
    micro-batch re-joins only the pickup dates of the hours it touched (a
    pruned read of those fact partitions) and rewrites those dates of the
    mart, leaving every other day as it is. A replayed batch rewrites the
    same dates, so restarts are idempotent.
    """
    from ridewx.plans.batch import read_dim

    def refresh(batch_dim: DataFrame, batch_id: int) -> None:
        spark = batch_dim.sparkSession
        if not _is_complete(spark, mart_table):
            build_mart(spark, fact_by_day, dim_table, mart_table)
            return
        days = batch_dim.select(F.to_date("hour_start").alias("pickup_date")).distinct()
        fact = _by_day(spark, fact_by_day, FACT_SCHEMA).join(days, "pickup_date", "left_semi")
        dim = read_dim(spark, dim_table).join(
            days.select(F.col("pickup_date").alias("_d")),
            F.to_date("hour_start") == F.col("_d"), "left_semi")
        rows = trip_enriched_one_weather(fact.drop("pickup_date"), dim).withColumn(
            "pickup_date", F.to_date("tpep_pickup_datetime"))
        replace_partitions(rows.checkpoint(eager=True), mart_table, ["pickup_date"])

    return start_dim_stream(docs_stream, dim_table, checkpoint, trigger, tz, on_update=refresh)


def _by_day(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A table partitioned by pickup date; without any trips it has no files to take a schema from."""
    return read_table(spark, table, T.StructType([*schema.fields, T.StructField("pickup_date", T.DateType())]))


def _is_complete(spark: SparkSession, table: str) -> bool:
    """Whether a write of the table has ended; one cut off leaves a folder without this marker."""
    return table_exists(spark, f"{table.rstrip('/')}/_SUCCESS")


def store_fact_by_day(fact: DataFrame, fact_by_day: str) -> None:
    """Store the fact partitioned by pickup date, the layout the live mart reads by day."""
    overwrite_table(fact.withColumn("pickup_date", F.to_date("tpep_pickup_datetime")), fact_by_day,
                    ["pickup_date"])


def build_fact_by_day(trips: DataFrame, zones: DataFrame, fact_by_day: str) -> None:
    """Build the fact and store it partitioned by pickup date.

    The raw trips are brought together by date, as fact rows are twice as large.
    """
    by_day = trips.withColumn("pickup_date", F.to_date("tpep_pickup_datetime")).hint("rebalance", "pickup_date")
    overwrite_gathered(build_trip_fact(by_day, zones), fact_by_day, ["pickup_date"])


def build_mart(spark: SparkSession, fact_by_day: str, dim_table: str, mart_table: str) -> None:
    """Write the whole mart from the stored fact and the current dimension (empty if none yet).

    The fact's files each hold one date, so the mart's rows need not be shuffled.
    """
    from ridewx.plans.batch import read_dim
    fact = _by_day(spark, fact_by_day, FACT_SCHEMA)
    overwrite_gathered(trip_enriched_one_weather(fact, read_dim(spark, dim_table)), mart_table, ["pickup_date"])


def ensure_mart(spark: SparkSession, fact_by_day: str, dim_table: str, mart_table: str) -> None:
    """Build the mart if no micro-batch has yet (no weather files have landed)."""
    if not _is_complete(spark, mart_table):
        build_mart(spark, fact_by_day, dim_table, mart_table)


def read_mart(spark: SparkSession, mart_table: str) -> DataFrame:
    """The live one-weather-per-trip mart, in mart columns."""
    return _by_day(spark, mart_table, ENRICHED_SCHEMA).select(*ENRICHED_COLUMNS)
