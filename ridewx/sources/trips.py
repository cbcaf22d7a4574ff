"""Raw trip files."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewx.schemas import TRIP_SCHEMA
from ridewx.sources.versions import matching_files


def read_trips(spark: SparkSession, uri: str) -> DataFrame:
    """Scan raw trip Parquet, keeping every column the file carries.

    Column names are lower-cased so files that spell ``PULocationID`` or
    ``pulocationid`` feed the same jobs; the scan itself stays lazy, so
    filters and projections of later steps reach the Parquet reader.
    """
    df = spark.read.parquet(uri)
    renamed = {c: c.lower() for c in df.columns if c != c.lower()}
    return df.withColumnsRenamed(renamed) if renamed else df


def read_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of Parquet trip files whose columns changed over time into one schema.

    A file may also be a folder of parts, as Spark writes large ones. Columns are matched whatever their case and
    cast to today's types; one that a file lacks is null in its rows. ``source_file`` names the file of each row,
    not the part. Single files with equal columns are read together.
    """
    alike: dict[tuple[str, str | None], list[str]] = {}
    for file in matching_files(spark, f"{folder.rstrip('/')}/*.parquet"):
        path = file.getPath().toString()
        parted = file.getPath().getName() if file.isDirectory() else None
        alike.setdefault((spark.read.parquet(path).schema.json(), parted), []).append(path)

    def as_today(schema: str, parted: str | None, paths: list[str]) -> DataFrame:
        rows = spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*paths)
        names = {c.lower(): c for c in rows.columns}
        source = F.lit(parted) if parted else F.col("_metadata.file_name")
        return rows.select(source.alias("source_file"), *[
            (F.col(names[f.name]).try_cast(f.dataType) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in TRIP_SCHEMA.fields])

    files = [as_today(*kind, paths) for kind, paths in alike.items()]
    none = spark.createDataFrame([], T.StructType([T.StructField("source_file", T.StringType()), *TRIP_SCHEMA.fields]))
    return reduce(DataFrame.unionByName, files) if files else none
