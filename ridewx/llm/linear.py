"""Small pieces shared by the text classifiers: samples, features and logistic fits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewx.llm.shingles import placed_word_hashes

# Everything but letters, digits and bytes of wider characters separates words.
_APART = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
# Bytes at the beginning of a word that stand for its stem.
_STEMS = (5, 6, 7, 8, 10)
# Texts are hashed together until they have so many bytes.
_BYTES_AT_ONCE = 1 << 18


def word_features(texts: list[str | None], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words and stems of each text, without punctuation.

    Returns the text's number and the hash of each feature, by text. What a text has more than
    once also counts as a second feature.
    """
    numbers, features = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    first, waiting, size = 0, [], 0
    for at, text in enumerate(texts, 1):
        waiting.append((text or "").lower().encode("utf-8", "surrogatepass"))
        size += len(waiting[-1])
        if size < _BYTES_AT_ONCE and len(waiting) < 1 << 20 and at < len(texts):
            continue
        places, hashes = placed_word_hashes(b" ".join(waiting).translate(_APART), _STEMS)
        owner = np.searchsorted(np.cumsum([len(t) + 1 for t in waiting]), places, "right").astype(np.uint64)
        # The text's number in the upper 20 bits, and 44 bits of the hash.
        keys, times = np.unique(owner << np.uint64(44) | hashes >> np.uint64(20), return_counts=True)
        again = keys[times > 1]
        found = np.concatenate([keys << np.uint64(20), (again << np.uint64(20)) * np.uint64(0x9E3779B97F4A7C15)])
        owner = np.concatenate([keys, again]) >> np.uint64(44)
        order = np.argsort(owner, kind="stable")
        numbers.append(owner[order].astype(np.int64) + first)
        features.append((found[order] >> np.uint64(64 - bits)).astype(np.int32))
        first, waiting, size = at, [], 0
    return np.concatenate(numbers), np.concatenate(features)


def bounded_sample(rows: DataFrame, size: int, seed: int, key: str = "doc_id") -> DataFrame:
    """At most ``size`` rows, chosen by a hash of their key, so reruns agree."""
    return rows.orderBy(F.xxhash64(key, F.lit(seed)), key).limit(size)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25,
                 weight: np.ndarray | None = None) -> np.ndarray:
    """Weights of a penalised logistic regression by Newton's method; the last one is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(x)) if weight is None else weight
    ridge = np.diag(np.append(np.full(x.shape[1] - 1, penalty), 1e-6))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (weight * (p - y)) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def scored(docs: DataFrame, scores: Callable[[pa.RecordBatch], dict[str, np.ndarray]], columns: list[str]) -> DataFrame:
    """Add double columns that ``scores`` computes from each batch of rows."""
    schema = docs.select(*[c for c in docs.columns if c not in columns], *[F.lit(0.0).alias(c) for c in columns]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in columns}
            yield pa.RecordBatch.from_pydict({**own, **scores(batch)})
    return docs.mapInArrow(run, schema)
