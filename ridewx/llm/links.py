"""Links between similar items: candidates from buckets, exact links, connected groups.

Items carry a *signature* (bytes of a fixed-length numpy row). Buckets come from
a locality-sensitive scheme. A large bucket is first compared with one leader. If
enough of it is very close to the leader, these items leave the bucket, and what
could still be linked to something that left is joined to the leader, so a group of
copies of any size costs one comparison a row. Other large buckets are only split
further. Small buckets are compared in full inside tasks.
The candidate groups found this way are then checked exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewx.llm.storage import stored

# Buckets up to this size are compared in full by one task.
SMALL_BUCKET = 500
# Items of one block when a group is checked exactly.
BLOCK_ITEMS = 1500
# Rounds of leaders before what is left of large buckets is compared in blocks.
LEADER_ROUNDS = 8

Compare = Callable[[np.ndarray, np.ndarray], np.ndarray]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables holding the complete rows of one key each, from rows sorted by an integer key."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if rest and rest[0].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, end - start))
    if rest:
        yield pa.Table.from_batches(rest)


def roots(linked: np.ndarray) -> np.ndarray:
    """The first item of each item's connected group, from a symmetric matrix of links."""
    root, before = np.arange(len(linked)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(axis=1, initial=len(linked)))
        root = root[root]
    return root


def _rows(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _within_buckets(dtype: str, similarity: Compare, link_at: float) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "bucket"):
            if len(group) < 2:
                continue
            rows, ids = _rows(group["signature"], dtype), group["id"].to_numpy()
            root = roots(similarity(rows, rows) >= link_at)
            other = np.flatnonzero(root != np.arange(len(root)))
            if len(other):
                yield pa.RecordBatch.from_pydict({"a": ids[other], "b": ids[root[other]]})
    return compare


def _with_leaders(dtype: str, pairwise: Compare) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = pairwise(_rows(batch.column("signature"), dtype), _rows(batch.column("leader_signature"), dtype))
                yield pa.RecordBatch.from_pydict({**{n: batch.column(n) for n in ("bucket", "id", "leader")},
                                                  "near": near.astype(np.float64)})
    return compare


def in_blocks(rows: DataFrame, group: str, size: str, block_items: int) -> DataFrame:
    """Deal each group into blocks and repeat a row for every pair of blocks it belongs to.

    Adds ``bucket`` (one for each pair of blocks), ``first`` and ``second`` (whether
    the row is in the first or the second block of that pair).
    """
    blocks = F.ceil(F.col(size) / block_items).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(7)), blocks).cast("int")
    return (rows.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("bucket", F.xxhash64(F.col(group), F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("first", F.col("own") <= F.col("other"))
            .withColumn("second", F.col("own") >= F.col("other"))
            .drop("own", "other"))


def candidate_links(members: DataFrame, dtype: str, similarity: Compare, pairwise: Compare,
                    link_at: float, leave_at: float, join_at: float,
                    split: Callable[[DataFrame, int], DataFrame] | None = None, dense_at: float = 0.0) -> DataFrame:
    """Links (a, b) that connect every two items of a bucket with similarity ``link_at`` or more.

    ``members`` has bucket, id and signature. Items at least ``leave_at`` similar to
    the leader leave a large bucket; items at least ``join_at`` similar are linked to
    it. ``join_at`` must be low enough that an item similar to one that left
    still reaches the leader. ``split`` may deal what is left into new buckets.
    A leader acts only if at least the share ``dense_at`` of its bucket would leave, so
    loose links to it never tie together items that are merely somewhat alike.
    """
    found = []
    for level in range(LEADER_ROUNDS + 1):
        sizes = members.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.min_by(F.struct("id", "signature"), F.xxhash64("id", F.lit(level))).alias("leader"))
        sizes = sizes.filter("size > 1")
        small = members.join(sizes.filter(F.col("size") <= SMALL_BUCKET).select("bucket"), "bucket")
        found.append(small.repartition("bucket").sortWithinPartitions("bucket")
                     .mapInArrow(_within_buckets(dtype, similarity, link_at), "a long, b long"))
        large = sizes.filter(F.col("size") > SMALL_BUCKET)
        if level == LEADER_ROUNDS:
            blocks = in_blocks(members.join(large.select("bucket", "size"), "bucket").withColumnRenamed("bucket", "whole"),
                               "whole", "size", SMALL_BUCKET)
            found.append(blocks.select("bucket", "id", "signature").repartition("bucket").sortWithinPartitions("bucket")
                         .mapInArrow(_within_buckets(dtype, similarity, link_at), "a long, b long"))
            break
        if large.isEmpty():
            break
        compared = stored(
            members.join(large.select("bucket", F.col("leader.id").alias("leader"),
                                      F.col("leader.signature").alias("leader_signature")), "bucket")
            .mapInArrow(_with_leaders(dtype, pairwise), "bucket long, id long, leader long, near double"), "leaders")
        leaves = (F.col("near") >= leave_at) | (F.col("id") == F.col("leader"))
        if dense_at:
            dense = compared.groupBy("bucket").agg((F.avg(leaves.cast("double")) >= dense_at).alias("dense"))
            compared = compared.join(dense, "bucket")
        else:
            compared = compared.withColumn("dense", F.lit(True))
        found.append(compared.filter(F.col("dense") & (F.col("near") >= join_at) & (F.col("id") != F.col("leader")))
                     .select(F.col("id").alias("a"), F.col("leader").alias("b")))
        left = compared.filter(~(F.col("dense") & leaves)).select("bucket", "id")
        members = stored(members.join(left, ["bucket", "id"]), "members")
        if split is not None:
            members = stored(split(members, level), "members")
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as (id, component).

    Alternates two steps that move links towards smaller neighbours until each
    group is a star. Ids without links are not returned.
    """
    ends = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct(), "links")
    before = None
    while True:
        both = ends.union(ends.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        ends = stored(small.select("a", F.col("least").alias("b"))
                      .union(small.filter("b > least").select("b", "least")).distinct(), "links")
        total = ends.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == before:
            return ends.select(F.col("a").alias("id"), F.col("b").alias("component")) \
                .union(ends.select("b", "b").distinct())
        before = total


def exact_links(items: DataFrame, linked: Callable[[list[bytes], list[bytes]], np.ndarray],
                block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Check all pairs within candidate groups.

    ``items`` has id, component, size (of the component), copies and content (bytes).
    ``linked`` gives the matrix of links between two lists of contents. Returns one
    row for each item and pair of blocks: id, n_links (copies of linked items) and
    root (an item that it is connected with).
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "bucket"):
            ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
            content = group["content"].to_pylist()
            first = np.flatnonzero(group["first"].to_numpy())
            second = np.flatnonzero(group["second"].to_numpy())
            part = linked([content[i] for i in first], [content[i] for i in second])
            same = len(first) == len(ids) == len(second)
            whole = np.zeros((len(ids), len(ids)), bool)
            whole[np.ix_(first, second)] = part
            if same:
                np.fill_diagonal(whole, False)
            else:
                whole |= whole.T
            yield pa.RecordBatch.from_pydict({"id": ids, "n_links": (whole @ copies.astype(np.float64)).astype(np.int64),
                                              "root": ids[roots(whole)]})

    return (in_blocks(items, "component", "size", block_items)
            .select("bucket", "id", "copies", "content", "first", "second")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(check, "id long, n_links long, root long"))
