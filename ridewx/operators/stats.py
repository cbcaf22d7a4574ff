"""Exact and approximate statistics that scale past one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str = "_k") -> DataFrame:
    """Rows per (group, value), nulls included; combined on each task before the shuffle."""
    return df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias(count_col))


def median_from_counts(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                       count_col: str = "_k", out_col: str = "median") -> DataFrame:
    """Exact median per group from (group, value, count) rows; nulls and NaN are ignored.

    Only the distinct values of a group are ordered by a window, never its
    raw rows. For an even count the two middle values are averaged; groups
    with no values are absent.
    """
    keys = list(group_cols)
    v = F.col(value_col)
    # Nulls are weighted out rather than filtered: a filter here would be pushed
    # below the counting and stop a caller's two uses of ``counts`` sharing one
    # scan and shuffle.
    valid = v.isNotNull() & ~F.isnan(v)
    w_run = Window.partitionBy(*keys).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    ranked = (counts.withColumn("_kv", F.when(valid, F.col(count_col)).otherwise(F.lit(0)))
              .withColumn("_hi", F.sum("_kv").over(w_run))
              .withColumn("_n", F.sum("_kv").over(w_all))
              .withColumn("_lo", F.col("_hi") - F.col("_kv") + 1))
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.ceil((F.col("_n") + 1) / 2)
    picks = ranked.where(valid & (((F.col("_lo") <= lower) & (F.col("_hi") >= lower))
                                  | ((F.col("_lo") <= upper) & (F.col("_hi") >= upper))))
    # One row covers both middle ranks or two rows cover one each: averaging the
    # picked distinct values gives the median in both cases.
    return picks.groupBy(*keys).agg(F.avg(value_col).alias(out_col))


def exact_median_by_group(df: DataFrame, group_cols: Sequence[str], value_col: str,
                          out_col: str = "median") -> DataFrame:
    """Exact median of ``value_col`` per group, ignoring nulls, without gathering a group's rows."""
    return median_from_counts(value_counts(df, group_cols, value_col), group_cols, value_col,
                              out_col=out_col)


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson's r over rows where both columns are present and not NaN, with the pair count.

    r is null for fewer than two pairs or when either column has no variance.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()
                     & ~F.isnan(F.col(x)) & ~F.isnan(F.col(y)))
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("r"))


def approx_quantiles_by_group(df: DataFrame, group_cols: Sequence[str], value_col: str,
                              quantiles: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate quantiles per group at rank error about n/accuracy.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so memory does not grow with the group size.
    """
    probs = list(quantiles.values())
    vals = df.where(F.col(value_col).isNotNull())
    agg = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value_col, probs, accuracy).alias("_q"))
    return agg.select(*group_cols, "n",
                      *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(quantiles)])


def rank_by_count(df: DataFrame, key: str | Sequence[str], count_col: str = "trips",
                  rank_col: str = "trip_rank", k: int | None = None,
                  key_ascending_nulls_last: bool = True) -> DataFrame:
    """Rank rows by ``count_col`` descending, ties to the smaller key(s); keep the top ``k``.

    With ``k`` the top rows are chosen by a distributed top-k before ranking,
    so the single-partition window only ever sees ``k`` rows. Without ``k``
    the input must already be small (for example one row per hour of day).
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(count_col).desc()] + [
        F.col(c).asc_nulls_last() if key_ascending_nulls_last else F.col(c).asc_nulls_first() for c in keys]
    top = df.orderBy(*order).limit(k) if k is not None else df
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
