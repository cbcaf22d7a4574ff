"""Toxicity scores by non-negative positive-unlabelled learning.

A linear classifier over hashed words is trained from a sample of confirmed toxic texts and
all other documents, which count as unlabelled. Its risk corrects for the toxic texts hidden among
them by the class prior, and is kept from turning negative. A logistic curve fitted
on the labelled training rows turns the outputs into probabilities.

Null and empty texts have no words and get the score of the bias alone. Without any
confirmed toxic text every score is 0. Scores depend on the text only, so copies agree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewx.llm.linear import bounded_sample, fit_logistic, scored, sigmoid, word_features
from ridewx.llm.storage import stored

FEATURE_BITS = 20
MAX_OF_LABEL = 3_000
# A word is a feature if its share among toxic texts exceeds that among all by so many standard errors.
MIN_SURPRISE = 4.0
# Two texts with the same rare word are often copies of one, so a word needs one more toxic text.
MIN_TOXIC_TEXTS = 3
# Each step of the fit reads all word sets once or more.
FIT_STEPS = 25
# Steps whose changes the fit remembers to judge the curvature of the risk.
REMEMBERED_STEPS = 8


def _margins(rows: np.ndarray, words: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Sum of the weights of each text's words, and the bias, which is the last weight."""
    return np.bincount(rows, weights[words], count) + weights[-1]


def _outputs(rows: np.ndarray, words: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the texts' outputs, followed by its slope for each weight."""
    p = sigmoid(_margins(rows, words, weights, len(times)))
    slope = p * (1 - p) * times
    return np.concatenate([[p @ times], np.bincount(words, slope[rows], len(weights) - 1), [slope.sum()]])


def _along_curvature(slopes: np.ndarray, changes: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Slopes scaled by the inverse curvature that earlier changes of weights and slopes show (limited-memory BFGS)."""
    step, shares = slopes.copy(), []
    for moved, turned in reversed(changes):
        shares.append(moved @ step / (moved @ turned))
        step -= shares[-1] * turned
    if changes:
        moved, turned = changes[-1]
        step *= moved @ turned / (turned @ turned)
    for (moved, turned), share in zip(changes, reversed(shares)):
        step += (share - turned @ step / (moved @ turned)) * moved
    return step


def fit_non_negative(toxic: Callable[[np.ndarray], np.ndarray], unlabelled: Callable[[np.ndarray], np.ndarray], prior: float,
                     size: int, steps: int = FIT_STEPS, decay: float = 1e-4) -> np.ndarray:
    """Weights, the bias last, that minimise the non-negative PU risk with sigmoid loss.

    Both functions take weights and return the mean output of their texts, followed by its slopes.
    """
    decays = np.append(np.full(size, decay), 0.0)

    def risk(w: np.ndarray) -> tuple[float, np.ndarray]:
        # Loss of calling a text positive is 1 - output, of calling it negative is the output.
        positive = prior * toxic(w)
        negative = unlabelled(w) - positive
        total = (negative if negative[0] >= 0 else 0.0) - positive
        return prior + total[0] + decays @ w**2 / 2, total[1:] + decays * w

    w = np.append(np.full(size, 0.3), -1.0)
    value, slopes = risk(w)
    changes: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        step = _along_curvature(slopes, changes)
        if not changes:
            step *= 1 / max(1e-12, np.abs(step).max())
        length = 1.0
        while True:
            tried = w - length * step
            new_value, new_slopes = risk(tried)
            if new_value <= value - 1e-4 * length * (step @ slopes) or length < 1e-3:
                break
            length /= 4
        if new_value >= value - 1e-7:
            break
        if (tried - w) @ (new_slopes - slopes) > 1e-12:
            changes = [*changes, (tried - w, new_slopes - slopes)][-REMEMBERED_STEPS:]
        w, value, slopes = tried, new_value, new_slopes
    return w


def _shares(docs: DataFrame, candidates: np.ndarray) -> tuple[np.ndarray, int]:
    """How many documents have each candidate word, and how many there are."""
    def count(batches):
        found, rows = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            found += np.bincount(word_features(batch.column("text").to_pylist(), FEATURE_BITS)[1], minlength=len(found))
        here = candidates[found[candidates] > 0]
        yield pa.RecordBatch.from_pydict({"word": np.append(here, -1), "n": np.append(found[here], rows)})

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    words, n = counts["word"].to_numpy(), counts["n"].to_numpy()
    out = np.zeros(1 << FEATURE_BITS, np.int64)
    out[words[words >= 0]] = n[words >= 0]
    return out, int(n[words < 0].sum())


def _unpacked(sets: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed = sets.column("words").to_pylist()
    return (np.repeat(np.arange(len(packed)), [len(p) // 4 for p in packed]), np.frombuffer(b"".join(packed), np.int32).astype(np.intp),
            sets.column("n").to_numpy().astype(float))


def _outputs_of_all(docs: DataFrame, code: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sum of the outputs of all documents with its slopes; those with the same words are counted together."""
    def word_sets(batches):
        for batch in batches:
            rows, words = word_features(batch.column("text").to_pylist(), FEATURE_BITS)
            rows, words = rows[code[words] >= 0], code[words][code[words] >= 0]
            packed = words[np.lexsort((words, rows))].tobytes()
            ends = 4 * np.searchsorted(rows, np.arange(batch.num_rows + 1))
            sets = Counter(packed[a:b] for a, b in zip(ends[:-1], ends[1:]))
            yield pa.RecordBatch.from_pydict({"words": pa.array(sets.keys(), pa.binary()), "n": pa.array(sets.values(), pa.int64())})

    sets = stored(docs.select("text").mapInArrow(word_sets, "words binary, n long").groupBy("words").agg(F.sum("n").alias("n")), "word_sets")
    def summed(weights: np.ndarray) -> np.ndarray:
        def part(batches):
            out = sum((_outputs(*_unpacked(b), weights) for b in batches), np.zeros(len(weights) + 1))
            yield pa.RecordBatch.from_pydict({"part": pa.array([out.tobytes()], pa.binary())})
        return sets.mapInArrow(part, "part binary").rdd.map(lambda r: np.frombuffer(r.part)).treeReduce(np.add)
    return summed


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_of_label: int = MAX_OF_LABEL, seed: int = 10) -> DataFrame:
    """Add ``score`` (0 to 1) to docs, which need doc_id and text.

    ``labels`` has the doc_id and toxic (0 or 1) of the rows that may be learnt from. The fit
    takes at most ``max_of_label`` of either label, and all other documents as unlabelled ones.
    """
    labels = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    known = bounded_sample(labels.filter("toxic = 1"), max_of_label, seed) \
        .unionByName(bounded_sample(labels.filter("toxic = 0"), max_of_label, seed))
    # The sample is bounded, so its ids can be sent to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    toxic = sample["toxic"].to_numpy() == 1
    if not toxic.any():
        return docs.withColumn("score", F.lit(0.0))
    rows, words = word_features(sample["text"].to_pylist(), FEATURE_BITS)
    among_toxic = np.bincount(words[toxic[rows]], minlength=1 << FEATURE_BITS)
    among_all, total = _shares(docs, np.flatnonzero(among_toxic >= MIN_TOXIC_TEXTS))
    share = (among_all + 1) / (total + 2)
    surprise = among_toxic / toxic.sum() - share
    kept = np.flatnonzero((surprise > MIN_SURPRISE * np.sqrt(share * (1 - share) / toxic.sum())) & (among_toxic >= MIN_TOXIC_TEXTS))
    code = np.full(1 << FEATURE_BITS, -1, np.int32)
    code[kept] = np.arange(len(kept))
    rows, words = rows[code[words] >= 0], code[words][code[words] >= 0]
    own = toxic[rows]
    confirmed = (np.cumsum(toxic)[rows[own]] - 1, words[own], np.ones(toxic.sum()))
    outputs_of_all = _outputs_of_all(docs, code)
    weights = fit_non_negative(lambda w: _outputs(*confirmed, w) / toxic.sum(),
                               lambda w: (outputs_of_all(w) - _outputs(*confirmed, w)) / max(1, total - toxic.sum()),
                               totals[1] / sum(totals.values()), len(kept))
    margins = _margins(rows, words, weights, len(toxic))
    share = np.array([totals.get(v, 0) / max(1, (toxic == v).sum()) for v in (0, 1)])
    slope, shift = fit_logistic(margins[:, None], toxic.astype(float), penalty=1e-3, weight=share[toxic.astype(int)])
    table = np.zeros((1 << FEATURE_BITS) + 1)
    table[kept], table[-1] = weights[:-1], weights[-1]

    def score(batch):
        found = word_features(batch.column("text").to_pylist(), FEATURE_BITS)
        return {"score": sigmoid(slope * _margins(*found, table, batch.num_rows) + shift)}

    return scored(docs, score, ["score"])
