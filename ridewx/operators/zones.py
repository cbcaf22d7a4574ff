"""The zone lookup dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def zone_key(text) -> Column:
    """Integer zone key of a CSV text field: blanks trimmed, base 10; else null."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def normalize_zone_key(zones: DataFrame) -> DataFrame:
    """Type the lookup: ``locationid`` becomes an int key, other fields stay as written.

    Every line is kept, including repeated keys and a repeated header line
    (whose key becomes null and so matches no trip).
    """
    others = [c for c in zones.columns if c != "locationid"]
    return zones.select(zone_key("locationid").alias("locationid"), *others)


def one_zone_per_key(zones_typed: DataFrame) -> DataFrame:
    """One lookup row per key (the smallest by value), for counts that must not repeat a trip."""
    attrs = [c for c in zones_typed.columns if c != "locationid"]
    return (zones_typed.where(F.col("locationid").isNotNull())
            .groupBy("locationid").agg(F.min(F.struct(*attrs)).alias("_zone"))
            .select("locationid", "_zone.*"))


def borough_per_key(zones_typed: DataFrame) -> DataFrame:
    """The borough of each key without surrounding blanks, the smallest if a key lists several."""
    return (zones_typed.where(F.col("locationid").isNotNull())
            .groupBy("locationid").agg(F.min(F.trim("borough")).alias("borough")))


def zone_keys(zones_typed: DataFrame) -> DataFrame:
    """Distinct non-null zone keys, for existence checks that must not fan out."""
    return zones_typed.select("locationid").where(F.col("locationid").isNotNull()).distinct()


def zone_lookup_conflicts(zones: DataFrame) -> DataFrame:
    """Lookup lines whose key is not an integer or is listed more than once.

    ``problem`` is ``not_integer`` or ``repeated_key``; clean lines are absent.
    """
    key = zone_key("locationid")
    w = Window.partitionBy("_key")
    return (zones.withColumn("_key", key)
            .withColumn("_n", F.count(F.lit(1)).over(w))
            .withColumn("problem", F.when(F.col("_key").isNull(), "not_integer")
                        .when(F.col("_n") > 1, "repeated_key"))
            .where(F.col("problem").isNotNull())
            .select("locationid", "borough", "zone", "problem"))
