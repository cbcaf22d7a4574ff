"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor.
DEFAULT_BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking its size.

    The check reads at most ``max_rows + 1`` rows. A dimension over the limit
    is left to the planner, which falls back to a shuffle join (with AQE
    splitting skewed partitions) instead of sending an unbounded table to
    every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_partitions(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when it has fewer.

    Large inputs arrive in many splits and are returned unchanged; a small
    input held in one or two splits (a single Parquet row group, say) is
    spread so that expensive work after it, such as writing or model
    fitting, uses every core.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) leave the layout to AQE.
        return df
    return df.repartition(target) if current < target else df
