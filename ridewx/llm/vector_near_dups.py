"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random Gaussian directions, and the
projections are cut into steps of a fixed width. Vectors that share all steps
of a table share a bucket. The number of projections grows with the number of vectors, so that few unlike vectors
meet, and the number of tables with it, so that a close pair hardly ever misses. Every link is
checked by its exact cosine in double precision.

Vectors are compared only when their labels are equal and not null. Null, empty
and zero vectors, and those with null or non-finite components, have no links. Rows
with equal vectors are compared once and link with each other. Input columns
other than the three named ones are ignored; a repeated id counts as one row each
time it occurs and is returned as often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewx.llm.links import candidate_links, connected, exact_links
from ridewx.llm.storage import stored

STEP = 2.0
# Unlike vectors that a vector may meet in a table, about.
CHANCE_MATES = 50
# Close pairs that no table brings together, at most.
MISSED = 0.002
SEED = 20


def _same_step(distance: float, step: float) -> float:
    """Chance that a Gaussian projection puts two points of this distance into the same step."""
    ratio = step / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio**2 / 2))


def tables_and_directions(vectors: int, min_cosine: float, step: float = STEP) -> tuple[int, int]:
    """Hash tables, and projections for each, that suit so many vectors."""
    close, unlike = (_same_step(math.sqrt(2 - 2 * cosine), step) for cosine in (min_cosine, 0.0))
    directions = max(2, math.ceil(math.log(max(vectors, 1) / CHANCE_MATES) / -math.log(unlike)))
    return math.ceil(math.log(MISSED) / math.log1p(-close**directions)), directions


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _bucketed(tables: int, directions: int, step: float, seed: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content").to_pylist()
            lengths = np.array([len(c) for c in contents], int)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                rows = _unit(np.frombuffer(b"".join(contents[i] for i in at), np.float64).reshape(len(at), -1))
                random = np.random.default_rng([seed, rows.shape[1]])
                across = random.normal(size=(rows.shape[1], tables * directions))
                steps = np.floor((rows @ across + random.uniform(0, step, tables * directions)) / step).astype(np.int64)
                mixed = (steps.reshape(len(at), tables, directions)
                         * random.integers(1, 2**62, directions)).sum(axis=2)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(pa.array(at)), "label": batch.column("label").take(pa.array(at)),
                    "length": np.full(len(at), length), "steps": pa.array(list(mixed)),
                    "signature": [r.tobytes() for r in rows.astype(np.float32)]})
    return hashed


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.93, vec_id: str = "vec_id",
                    embedding: str = "embedding", label: str = "label", step: float = STEP, seed: int = SEED) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (whether it is its group's smallest id)."""
    value = F.col(embedding).cast("array<double>")
    usable = (F.col(label).isNotNull() & (F.size(value) > 0) & F.exists(value, lambda x: x != 0)
              & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
    rows = stored(vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                                 F.when(F.coalesce(usable, F.lit(False)), value).alias("value"))
                  .withColumn("key", F.when(F.col("value").isNotNull(), F.sha2(F.to_json(F.struct("label", "value")), 256))),
                  "vectors")
    distinct = rows.filter("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("value").alias("value"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = [np.asarray(v, np.float64).tobytes() for v in batch.column("value").to_pylist()]
            yield pa.RecordBatch.from_pydict({**{n: batch.column(n) for n in ("key", "id", "copies", "label")},
                                              "content": pa.array(content, pa.binary())})

    label_type = rows.schema["label"].dataType.simpleString()
    distinct = stored(distinct.mapInArrow(packed, f"key string, id long, copies long, label {label_type}, content binary"),
                      "distinct_vectors")
    tables, directions = tables_and_directions(distinct.count(), min_cosine, step)
    hashed = distinct.mapInArrow(_bucketed(tables, directions, step, seed),
                                 f"id long, label {label_type}, length long, steps array<long>, signature binary")
    members = stored(hashed.select("id", "signature", "label", "length", F.posexplode("steps").alias("table", "cell"))
                     .select(F.xxhash64("label", "length", "table", "cell").alias("bucket"), "id", "signature"), "members")
    # An angle twice as wide still reaches the leader from what left the bucket.
    wide = float(np.cos(2 * np.arccos(min_cosine))) - 1e-4
    links = candidate_links(members, "float32", lambda a, b: a @ b.T, lambda a, b: (a * b).sum(axis=1),
                            min_cosine - 1e-5, min_cosine, wide)
    groups = connected(links)

    def linked(a: list[bytes], b: list[bytes]) -> np.ndarray:
        left, right = (_unit(np.frombuffer(b"".join(x), np.float64).reshape(len(x), -1)) for x in (a, b))
        return left @ right.T >= min_cosine

    groups = groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component")
    checked = stored(exact_links(distinct.join(groups, "id").select("id", "component", "size", "copies", "content"),
                                 linked), "checked")
    final = connected(checked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = checked.groupBy("id").agg(F.sum("n_links").alias("others"))
    classes = (distinct.select("key", "id", "copies").join(counted, "id", "left").join(final, "id", "left")
               .select("key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (rows.select("vec_id", "key").join(classes, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
