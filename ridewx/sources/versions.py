"""Stored tables that stay readable while a job replaces them.

Each replacement writes a new folder, ``version-<number>``, beside the old ones. Readers
take the latest version whose write has ended, so a job that breaks off changes
nothing. Rows can be added to a version as parts, each a folder of its own; writing a part
again replaces it, so a repeated delivery counts once. Old versions stay until their
owner removes them. Run the jobs that change one table one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Looking up each value in a large dictionary takes much of the time of writing wide rows. So columns of many different
# values leave their dictionary early, and the stronger codec makes up for the space.
FILE_OPTIONS = {"parquet.dictionary.page.size": str(64 * 1024), "compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def matching_files(spark: SparkSession, pattern: str) -> list:
    """Hadoop's status of each file or folder that matches a pattern, by path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(found or [], key=lambda status: status.getPath().toString())


def _found(spark: SparkSession, pattern: str) -> list[str]:
    return [status.getPath().toString() for status in matching_files(spark, pattern)]


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the latest complete version of the table, None before the first one."""
    complete = _found(spark, f"{table}/version-*/_SUCCESS")
    return complete[-1].rpartition("/")[0] if complete else None


@contextmanager
def _busy_cores(spark: SparkSession, tasks_per_core: int = 8) -> Iterator[None]:
    """Settings that keep all cores busy while a table is written.

    Files are read in several tasks per core, as with about one each most cores wait for the last tasks. Code
    generated for wide rows may exceed 8000 bytes, which the JVM never compiles; such steps then run one by one.
    """
    settings = {"spark.sql.files.minPartitionNum": tasks_per_core * spark.sparkContext.defaultParallelism,
                "spark.sql.codegen.hugeMethodLimit": 8000}
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_version(rows: DataFrame, table: str) -> str:
    """Replace the table's rows; returns the new version's folder. Never touches an older version."""
    begun = _found(rows.sparkSession, f"{table}/version-*")
    number = int(begun[-1].rpartition("-")[2]) + 1 if begun else 1
    folder = f"{table}/version-{number:08d}"
    with _busy_cores(rows.sparkSession):
        rows.write.options(**FILE_OPTIONS).parquet(folder)
    return folder


def write_part(rows: DataFrame, version: str, part: str) -> None:
    """Add rows to a version, or replace those that the same part added before."""
    with _busy_cores(rows.sparkSession):
        rows.write.mode("overwrite").options(**FILE_OPTIONS).parquet(f"{version}/part-{part}")


def read_version(spark: SparkSession, version: str, schema: T.StructType) -> DataFrame:
    """All rows of a version; the schema may leave out columns that the files hold."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(version)
