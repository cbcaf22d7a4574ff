"""Whether the stored stages of the trip data still add up to the raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewx.functions.timecols import hour_floor_ntz
from ridewx.operators.weather import local_hour_start


def mart_reconciliation(trips: DataFrame, zones_typed: DataFrame, weather: DataFrame) -> DataFrame:
    """Rows and revenue per pickup date: raw, in the fact and in the enriched mart.

    A join repeats a trip once for each match of its key, and keeps it if there is none. So both joins are
    worked out from counts: trips per zone and hour, times the lookup's lines for that zone,
    times the observations in that hour. No trip is joined.
    """
    groups = (trips.groupBy(hour_floor_ntz("tpep_pickup_datetime").alias("hour"), F.col("pulocationid").alias("zone"))
              .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))
    lines = zones_typed.where("locationid IS NOT NULL").groupBy(F.col("locationid").alias("zone")).agg(F.count(F.lit(1)).alias("lines"))
    seen = (weather.where("timestamp IS NOT NULL").groupBy(local_hour_start("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("observations")))
    in_fact = F.coalesce("lines", F.lit(1))
    in_mart = in_fact * F.coalesce("observations", F.lit(1))
    stages = {"raw": F.lit(1), "fact": in_fact, "enriched": in_mart}
    return (groups.join(lines, "zone", "left").join(seen, "hour", "left").groupBy(F.to_date("hour").alias("pickup_date"))
            .agg(*[F.sum(F.col("trips") * n).alias(f"{stage}_rows") for stage, n in stages.items()],
                 *[F.sum(F.col("revenue") * n).alias(f"{stage}_revenue") for stage, n in stages.items()]))
