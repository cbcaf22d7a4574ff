"""Landed weather poll files, as batch or streaming DataFrames.

Every reader returns the same three columns: ``file_name``, ``landed_at``
(when the file appeared) and ``body`` (the file's text). Two layouts are
supported: a folder of raw JSON files as the poller writes them, and a table
of already-collected documents (Parquet with those three columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewx.schemas import LANDED_DOC_SCHEMA
from ridewx.sources.versions import matching_files


def _raw_files_to_docs(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_landed_json_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Batch read of a folder of poll files, one row per file with its whole text.

    Spark's file sources pass over empty files, so these come from the folder's listing.
    """
    docs = _raw_files_to_docs(spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True))
    empty = [(f.getPath().getName(), f.getModificationTime()) for f in matching_files(spark, f"{folder.rstrip('/')}/{glob}")
             if f.isFile() and f.getLen() == 0]
    if not empty:
        return docs
    rows = spark.createDataFrame(empty, "file_name string, millis long")
    return docs.unionByName(rows.select("file_name", F.timestamp_millis("millis").alias("landed_at"), F.lit("").alias("body")))


def stream_landed_json_files(spark: SparkSession, folder: str, glob: str = "*.json",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of poll files; each new file becomes one row.

    Files are picked up in modification-time order. Producers should move a
    finished file into the folder so a half-written file is never read.
    """
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _raw_files_to_docs(reader.text(folder, wholetext=True))


def read_weather_docs(spark: SparkSession, uri: str) -> DataFrame:
    """Batch read of a table of landed documents (Parquet)."""
    return spark.read.parquet(uri).select(*[f.name for f in LANDED_DOC_SCHEMA.fields])


def stream_weather_docs(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of document-table files under the declared schema.

    ``glob`` selects which files of the folder belong to the table (for
    example ``weather_docs*.parquet``); each file is processed once per
    checkpoint.
    """
    reader = spark.readStream.schema(LANDED_DOC_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
