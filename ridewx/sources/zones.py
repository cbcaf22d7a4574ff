"""The zone lookup file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewx.schemas import ZONE_CSV_SCHEMA


def read_zones(spark: SparkSession, uri: str, fmt: str | None = None) -> DataFrame:
    """Read the zone lookup as text columns ``locationid, borough, zone, service_zone``.

    A CSV is read with its header row under a declared all-text schema (no
    inference pass over the file), so a key such as ``" 7"`` or a repeated
    header line arrives exactly as written and is typed later by
    ``operators.zones.normalize_zone_key``. A Parquet copy of the same lines
    is accepted too.
    """
    fmt = fmt or ("csv" if uri.lower().endswith((".csv", ".csv.gz")) else "parquet")
    if fmt == "csv":
        df = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).schema(ZONE_CSV_SCHEMA).csv(uri))
    else:
        df = spark.read.format(fmt).load(uri)
        df = df.withColumnsRenamed({c: c.lower() for c in df.columns if c != c.lower()})
    return df.select(*[F.col(f.name).cast("string") for f in ZONE_CSV_SCHEMA.fields])
