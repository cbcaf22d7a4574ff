"""Whether the values of a table's columns changed from one month to the next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewx.functions.timecols import month_start_ntz


def monthly_drift(rows: DataFrame, time: str, months: Sequence[dt.date], columns: Sequence[str], codes: Collection[str]) -> DataFrame:
    """Null shares and drift of each column, for every month but the first against the one before it.

    drift goes from 0 (same distribution) to 1. For ``codes`` it is half the sum of the differences between
    the values' shares, for numbers the greatest difference between the shares up to any value. It is null if a
    month has no values. Rows are first counted per column and value.
    """
    def cell(name: str):
        nothing = F.lit(None)
        code, number = (F.col(name), nothing) if name in codes else (nothing, F.col(name))
        return F.struct(F.lit(name.lower()).alias("column_name"), code.cast("string").alias("code"), number.cast("double").alias("number"))

    numbers = range(len(months))
    counts = (rows.withColumn("_month", month_start_ntz(time)).where(F.col("_month").isin(list(months)))
              .select("_month", F.inline(F.array(*map(cell, columns)))).groupBy("column_name", "code", "number")
              .agg(*[F.count_if(F.col("_month") == F.lit(m)).alias(f"n{i}") for i, m in enumerate(months)])
              .withColumn("filled", F.col("code").isNotNull() | F.col("number").isNotNull()))
    whole = Window.partitionBy("column_name", "filled")
    up_to = whole.orderBy("number")
    counts = counts.select("*", *[F.sum(f"n{i}").over(whole).alias(f"all{i}") for i in numbers],
                           *[F.sum(f"n{i}").over(up_to).alias(f"up{i}") for i in numbers])

    def apart(part: str, i: int):
        return F.when(F.col("filled"), F.abs(F.try_divide(f"{part}{i}", f"all{i}") - F.try_divide(f"{part}{i - 1}", f"all{i - 1}")))

    def null_share(i: int):
        return F.try_divide(F.sum(F.when(~F.col("filled"), F.col(f"n{i}")).otherwise(0)), F.sum(f"n{i}"))

    is_code = F.col("column_name").isin([c.lower() for c in codes])
    pairs = [F.struct(F.lit(months[i]).alias("month"), null_share(i).alias("null_share"), null_share(i - 1).alias("null_share_before"),
                      F.when(is_code, F.sum(apart("n", i)) / 2).otherwise(F.max(apart("up", i))).alias("drift")) for i in numbers[1:]]
    found = counts.groupBy("column_name").agg(F.array(*pairs).alias("pairs")).select("column_name", F.inline("pairs"))
    # Months without any rows are reported too.
    every = rows.sparkSession.createDataFrame([(m, c.lower()) for m in months[1:] for c in columns], "month date, column_name string")
    return every.join(found, ["month", "column_name"], "left")
