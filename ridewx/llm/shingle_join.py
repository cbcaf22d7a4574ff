"""Self-join of texts on the Jaccard similarity of their word shingles, by chosen paths.

Each text gets a minhash sketch: as many sampled tokens as it has places. A run
chooses places at random and splits the texts by their tokens there; buckets that
stay large are split again on further places chosen by the bucket's path, small
ones are compared in full by their sketches. Runs are repeated until a pair at the wanted
similarity is missed with a probability below ``1 - recall``. All pairs within the groups found
are then checked on their whole shingle sets. Texts that share a template but are not similar
enough part at the sketches and form no group.

Texts with equal words (ignoring case and white space) are copies, compared once.
Texts without words have no links. A text shorter than a shingle is one shingle.
Ids are expected to be unique. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewx.llm.links import candidate_links, connected, exact_links
from ridewx.llm.shingles import mixed, shingle_hashes, word_hashes
from ridewx.llm.storage import stored

# A multiple of eight below 256.
PLACES = 224
SEED = 8
# A large bucket is a group of near copies if at least this share is close to a member chosen at random.
DENSE_SHARE = 0.25


def sketch(shingles: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The smallest 32-bit hash of the shingles at each place."""
    random = np.random.default_rng(SEED).integers(0, 2**32, (2, places), np.uint32)
    least = np.full(places, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        part = (values[None, at:at + 4096] ^ random[0][:, None]) * (random[1][:, None] | np.uint32(1))
        part ^= part >> np.uint32(15)
        part *= np.uint32(0x2C1B3C6D)
        np.minimum(least, part.min(axis=1), out=least)
    return (mixed(least.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _equal_share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal places in each row. Eight places are added up at a time, in the bytes of a word."""
    words = (a == b).view(np.uint64).sum(axis=1)
    return (words * np.uint64(0x0101010101010101) >> np.uint64(56)) / PLACES


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal places between all rows of a and all rows of b."""
    return np.array([_equal_share(row, b) for row in a])


def _sketched(width: int, runs: int):
    """Whole tokens at the places where the runs start, and a byte of the token at every place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, signatures, starts = [], [], []
            for text in batch.column("text").to_pylist():
                words = word_hashes(text or "")
                tokens = sketch(shingle_hashes(words, width)) if len(words) else None
                keys.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None)
                signatures.append(tokens.astype(np.uint8).tobytes() if len(words) else None)
                starts.append(tokens[:runs].astype(np.int64) if len(words) else None)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "key": pa.array(keys, pa.binary()),
                                              "signature": pa.array(signatures, pa.binary()),
                                              "starts": pa.array(starts, pa.list_(pa.int64()))})
    return run


def _shingle_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = [np.unique(shingle_hashes(word_hashes(t or ""), width)).tobytes()
                       for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({**{n: batch.column(n) for n in ("id", "component", "size", "copies")},
                                              "content": pa.array(content, pa.binary())})
    return run


def _linked(similarity: float):
    def linked(a: list[bytes], b: list[bytes]) -> np.ndarray:
        """Which sets of a and b are similar enough, counting their shared shingles exactly."""
        left, right = ([np.frombuffer(x, np.uint64) for x in side] for side in (a, b))
        sizes = [np.array([len(x) for x in side]) for side in (left, right)]
        if len(left) * len(right) <= 16:
            shared = np.array([[len(np.intersect1d(x, y, assume_unique=True)) for y in right] for x in left], np.int64)
        else:
            shared = np.zeros((len(left), len(right)), np.float32)
            values = [np.concatenate(side) for side in (left, right)]
            common = np.intersect1d(*values)
            rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
            for start in range(0, len(common), 2048):
                part = common[start:start + 2048]
                marks = []
                for side in (0, 1):
                    at = np.searchsorted(part, values[side])
                    hit = np.flatnonzero(part[np.minimum(at, len(part) - 1)] == values[side])
                    mark = np.zeros((len(sizes[side]), len(part)), np.float32)
                    mark[rows[side][hit], at[hit]] = 1
                    marks.append(mark)
                shared += marks[0] @ marks[1].T
        both = sizes[0][:, None] + sizes[1][None, :] - shared
        return shared >= similarity * both - 1e-9
    return linked


def _path_splitter(similarity: float):
    """Deal the members of a bucket into new ones, on places chosen by the bucket's path.

    A pair at the wanted similarity is expected to share one new bucket for each old one, and two
    after the first split, so that few pairs part on all of their paths.
    """
    def split(members: DataFrame, level: int) -> DataFrame:
        wanted = (2 if level == 0 else 1) / similarity
        more = (F.pmod(F.xxhash64("bucket", F.lit(level)), F.lit(10_000)) < round(10_000 * (wanted % 1))).cast("int")
        chosen = F.transform(F.sequence(F.lit(1), F.lit(int(wanted)) + more),
                             lambda i: F.pmod(F.xxhash64("bucket", i, F.lit(level)), F.lit(PLACES)).cast("int"))
        return (members.withColumn("place", F.explode(F.array_distinct(chosen)))
                .withColumn("bucket", F.xxhash64("bucket", "place", F.substring("signature", F.col("place") + 1, F.lit(1))))
                .drop("place"))
    return split


def similar_texts(docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.999,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: doc_id, class_id (smallest id connected by links) and n_links."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # A pair at the wanted similarity shares the token of a run's first place with that probability.
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity) * 1.5 / similarity)
    rows = stored(docs.mapInArrow(_sketched(width, runs), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                                          "key binary, signature binary, starts array<long>"), "sketches")
    distinct = stored(rows.filter("key IS NOT NULL").groupBy("key").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature"),
        F.first("starts").alias("starts")), "distinct_texts")
    members = distinct.select("id", "signature", F.posexplode("starts").alias("run", "token")) \
        .select(F.xxhash64("run", "token").alias("bucket"), "id", "signature")
    # Sketches estimate the similarity; the margin is over three standard deviations.
    margin = 3.2 * math.sqrt(similarity * (1 - similarity) / PLACES)
    groups = connected(candidate_links(
        members, "uint8", agreement, _equal_share,
        similarity - margin, 1 - 1.5 * (1 - similarity), 1 - 2.5 * (1 - similarity) - margin,
        _path_splitter(similarity), DENSE_SHARE))
    groups = groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component") \
        .join(distinct.select("id", "copies"), "id")
    sets = docs.withColumnRenamed("doc_id", "id").join(groups, "id").select("id", "component", "size", "copies", "text") \
        .mapInArrow(_shingle_sets(width), "id long, component long, size long, copies long, content binary")
    checked = stored(exact_links(sets, _linked(similarity)), "checked")
    final = connected(checked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = checked.groupBy("id").agg(F.sum("n_links").alias("others"))
    classes = (distinct.select("key", "id", "copies").join(counted, "id", "left").join(final, "id", "left")
               .select("key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("class_id")))
    return (rows.select("doc_id", "key").join(classes, "key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
