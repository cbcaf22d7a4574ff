"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into four segments of 16 bits, each with its own hash index. A code
within distance 4 * (r + 1) - 1 of a query has a segment within r. The search radius of
the segments grows from 0 until the k-th best verified distance is covered in
that way. Queries are matched with all codes in blocks; each block answers
exactly, and the best answers of all blocks are merged.

Null codes neither search nor are found. A query doesn't find its own id. Ties are
ordered by id; with fewer than k other codes, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewx.llm.links import whole_groups

SEGMENTS, SEGMENT_BITS = 4, 16
BLOCK_CODES, BLOCK_QUERIES = 16_384, 512


def sign_codes(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """id and a 64-bit code for each vector: the signs of its products with 64 random directions.

    The directions are the same for all vectors of a length, so close vectors have close codes. Null and
    non-finite components count as 0; null and empty vectors have a null code.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            codes = np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths[lengths > 0]):
                at = np.flatnonzero(lengths == length)
                rows = lists.take(pa.array(at)).flatten().fill_null(0).to_numpy(zero_copy_only=False).reshape(-1, length)
                directions = np.random.default_rng(length).normal(size=(length, SEGMENTS * SEGMENT_BITS))
                signs = np.where(np.isfinite(rows), rows, 0) @ directions > 0
                codes[at] = np.packbits(signs, axis=1).view(np.int64)[:, 0]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, mask=lengths == 0)], ["id", "code"])

    kind = vectors.schema[vec_id].dataType.simpleString()
    return (vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
            .mapInArrow(code, f"id {kind}, code long"))


@lru_cache(maxsize=None)
def _flips(bits: int) -> np.ndarray:
    """All 16-bit values with so many bits set."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(SEGMENT_BITS), bits)], np.int64)


class SegmentIndex:
    """Hash indexes over the segments of one block of codes."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.codes = ids[order], codes[order]
        parts = [(self.codes >> np.uint64(SEGMENT_BITS * s)).astype(np.int64) & 0xFFFF for s in range(SEGMENTS)]
        self.order = [np.argsort(p, kind="stable") for p in parts]
        self.starts = [np.searchsorted(p[o], np.arange(2**SEGMENT_BITS + 1)) for p, o in zip(parts, self.order)]

    def search(self, query_id: int, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes."""
        seen = self.ids == query_id
        found, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            new = []
            for s in range(SEGMENTS):
                cells = (int(code) >> SEGMENT_BITS * s & 0xFFFF) ^ _flips(radius)
                low, high = self.starts[s][cells], self.starts[s][cells + 1]
                full = np.flatnonzero(high > low)
                sizes = (high - low)[full]
                if len(full):
                    at = np.repeat(low[full] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    new.append(self.order[s][at])
            if new:
                new = np.unique(np.concatenate(new))
                new = new[~seen[new]]
                seen[new] = True
                found = np.concatenate([found, new])
                distances = np.concatenate([distances, np.bitwise_count(self.codes[new] ^ code).astype(np.int64)])
                best = np.lexsort((found, distances))[:k]
                found, distances = found[best], distances[best]
            if len(found) == k and distances[-1] < SEGMENTS * (radius + 1):
                break
        return self.ids[found], distances


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest codes of each query; both tables have id and code (long).

    Returns query_id, rank, id and distance.
    """
    codes, queries = (t.select("id", "code").filter("id IS NOT NULL AND code IS NOT NULL") for t in (codes, queries))
    code_blocks = max(1, -(-codes.count() // BLOCK_CODES))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(table: DataFrame, own: int, other: int, is_query: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own))
        pair = (F.col("other") * own + block) if is_query else (block * other + F.col("other"))
        return table.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(other - 1)))) \
            .select(pair.cast("long").alias("pair"), "id", "code", F.lit(is_query).alias("is_query"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "pair"):
            ids, values = group["id"].to_numpy(), group["code"].to_numpy().view(np.uint64)
            asks = group["is_query"].to_numpy()
            if asks.all():
                continue
            index = SegmentIndex(ids[~asks], values[~asks])
            for query, code in zip(ids[asks], values[asks]):
                found, distances = index.search(query, code, k)
                yield pa.RecordBatch.from_pydict({"query_id": np.full(len(found), query), "id": found, "distance": distances})

    best = (dealt(codes, code_blocks, query_blocks, False).unionByName(dealt(queries, query_blocks, code_blocks, True))
            .repartition(max(1, code_blocks * query_blocks), "pair").sortWithinPartitions("pair")
            .mapInArrow(search, "query_id long, id long, distance long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
