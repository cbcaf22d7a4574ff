"""Shards of bounded size by extendible hashing.

Rows are placed by the leading bits of their key's hash. A shard that exceeds the
byte limit is split on one more bit, and only such shards are. The directory of shards is a table.

Rows with a null text count no bytes. Equal keys have equal hashes and stay
together: a shard whose rows all share one hash, or a single row, may exceed the limit.
An empty table has no shards. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewx.llm.storage import stored

# Bits that one pass over the rows looks ahead.
BITS_AT_ONCE = 6


def _prefix(hashed: Column, bits: Column) -> Column:
    """The leading bits of a 64-bit hash as text of zeros and ones."""
    return F.substring(F.lpad(F.conv(F.hex(hashed), 16, 2), 64, "0"), F.lit(1), bits)


def shard_directory(sized: DataFrame, max_bytes: int) -> DataFrame:
    """Shards (shard, depth, shard_bytes, shard_rows) for rows with hash and bytes."""
    directory, crowded, depth = None, None, 0
    while True:
        # Sizes of all prefixes that extend the shards still too large.
        cells = sized.withColumn("cell", _prefix(F.col("hash"), F.lit(depth + BITS_AT_ONCE)))
        if crowded is not None:
            cells = cells.withColumn("shard", F.substring("cell", 1, depth)).join(crowded, "shard", "left_semi")
        cells = stored(cells.groupBy("cell").agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows"), F.min("hash").alias("low"), F.max("hash").alias("high")), "cells")
        prefixes = (cells.withColumn("depth", F.explode(F.sequence(F.lit(depth + (crowded is not None)), F.lit(depth + BITS_AT_ONCE))))
                    .withColumn("shard", F.substring(F.col("cell"), F.lit(1), F.col("depth")))
                    .groupBy("shard", "depth").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"),
                                                   (F.min("low") == F.max("high")).alias("alike")))
        fits = (F.col("shard_bytes") <= max_bytes) | F.col("alike")
        prefixes = stored(prefixes.withColumn("fits", fits), "prefixes")
        # A prefix is a shard if it fits and the shorter one, from which it was split, doesn't.
        split = prefixes.filter("NOT fits").select(F.col("shard").alias("parent"), (F.col("depth") + 1).alias("depth"))
        first = prefixes.filter(f"fits AND depth = {depth + (crowded is not None)}")
        leaves = first.unionByName(prefixes.filter(f"fits AND depth > {depth + (crowded is not None)}")
                                   .withColumn("parent", F.expr("left(shard, depth - 1)"))
                                   .join(split, ["parent", "depth"], "left_semi").select(*first.columns))
        leaves = leaves.select("shard", "depth", "shard_bytes", "shard_rows")
        directory = leaves if directory is None else directory.unionByName(leaves)
        depth += BITS_AT_ONCE
        crowded = prefixes.filter(f"NOT fits AND depth = {depth}").select("shard")
        if crowded.isEmpty():
            return directory


def assign_shards(docs: DataFrame, max_bytes: int = 32 << 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of each row: doc_id, bytes, shard, depth, shard_bytes and shard_rows."""
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
                               F.xxhash64(doc_id).alias("hash")), "sized")
    directory = stored(shard_directory(sized, max_bytes), "directory")
    depths = [r.depth for r in directory.select("depth").distinct().collect()] or [0]
    prefixes = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(F.col("hash"), F.lit(d)).alias("shard")) for d in depths])
    return (sized.select("doc_id", "bytes", F.inline(prefixes)).join(directory, ["shard", "depth"])
            .select("doc_id", "bytes", "shard", "depth", "shard_bytes", "shard_rows"))


def write_shards(docs: DataFrame, shards: DataFrame, folder: str, doc_id: str = "doc_id") -> None:
    """Write each shard's rows as one folder ``shard=<bits>`` of Parquet files."""
    placed = docs.join(shards.select(F.col("doc_id").alias(doc_id), F.concat(F.lit("b"), "shard").alias("shard")), doc_id)
    placed.repartition("shard").write.partitionBy("shard").parquet(folder)
