"""Path-based Parquet tables in the shared store.

Full replacement writes a new version of the table (``sources.versions``), so a job
that breaks off leaves the old rows readable. Partitioned tables are plain folders;
partial replacement uses dynamic partition overwrite, so only the partitions
present in the new rows are rewritten and every other partition is left
untouched.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridewx.sources.versions import latest_version, write_version


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the whole table at ``path`` with ``df``; errors propagate to the caller.

    Returns the folder to read: the new version, or ``path`` itself if the table is partitioned.
    """
    if not partition_by:
        return write_version(df, path)
    _balanced(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return path


@contextmanager
def _open_files(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """Let a task write up to ``most`` partitions side by side; sorting its rows by partition first could spill them."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(most))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def overwrite_gathered(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Replace a partitioned table by rows that already lie together by partition, without moving them again."""
    with _open_files(df.sparkSession):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return path


def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Size write tasks: rebalance on the partition columns for a partitioned write.

    The rebalance hint lets AQE group rows of a partition value into few
    files and split a partition value that holds a large share of the rows
    over several tasks, so one hot day cannot stall the write.
    """
    if partition_by:
        return df.hint("rebalance", *partition_by)
    return df


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Append ``df`` to the table at ``path``."""
    writer = _balanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Rewrite only the partitions of ``path`` that ``df`` holds rows for."""
    (_balanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return path


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table, its latest version if it has any; with ``schema`` a missing table reads as empty."""
    path = latest_version(spark, path) or path
    if schema is not None and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists in the Hadoop file system of the session."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))
    except Exception:
        # Without the JVM gateway (Spark Connect), probe by reading the folder.
        try:
            spark.read.parquet(path).schema
            return True
        except Exception:
            return False


def merge_into_partitions(spark: SparkSession, path: str, updates: DataFrame, partition_col: str,
                          merge, schema) -> str:
    """Upsert ``updates`` into the partitioned table at ``path``.

    Only the partitions that ``updates`` touches are read (a semi join on the
    partition column, which dynamic partition pruning turns into a pruned
    scan) and rewritten; ``merge(stored_rows, updates)`` returns their new
    rows. The merged rows are checkpointed to the shared checkpoint folder
    before the overwrite, so the write does not read the files it replaces.
    """
    stored = read_table(spark, path, schema)
    touched = updates.select(partition_col).distinct()
    affected = stored.join(touched, partition_col, "left_semi")
    merged = merge(affected, updates).checkpoint(eager=True)
    return replace_partitions(merged, path, [partition_col])


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder in the Hadoop file system of the session."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
    except Exception:
        import os
        return os.path.isdir(path)

