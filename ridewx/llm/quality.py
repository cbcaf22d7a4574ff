"""Text quality by co-training two classifiers on separate views.

One classifier sees the text's content (frequencies of patterns of three characters), the other
the page's metadata (size, layout, language and source). Starting from labelled
texts, each round every classifier labels those of all unlabelled texts that it is
most sure of, and the other one learns from them too. A logistic combination of both outputs,
fitted on labelled texts that neither was trained on, scores all documents.

Null and empty texts are rejected with quality 0. Without labels of both classes every other
text gets 1. Missing metadata counts as a value of its own.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewx.llm.linear import bounded_sample, fit_logistic, scored, sigmoid

MAX_LABELLED = 4_000
ROUNDS = 4
# Unlabelled texts that each classifier labels in a round, as a share of the labelled ones.
SHARE_PER_ROUND = 0.1
PATTERNS = 256

# Letters become "a", capitals "A", digits "0", wider characters one class; other signs stay.
_CLASSES = np.arange(256, dtype=np.int64)
for _low, _high, _class in ((97, 122, 97), (65, 90, 65), (48, 57, 48), (128, 255, 97), (9, 13, 10)):
    _CLASSES[_low:_high + 1] = _class
# Which code points are capitals; there are none above.
_CAPITALS = np.array([chr(c).isupper() for c in range(0x20000)] + [False])


def content_view(text: str | None) -> np.ndarray:
    """Log frequencies of hashed patterns of three character classes."""
    data = _CLASSES[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    codes = ((data[:-2] * 129 + data[1:-1]) * 257 + data[2:]) * 2654435761 >> 16 & PATTERNS - 1
    return np.log1p(1000 * np.bincount(codes, minlength=PATTERNS) / max(1, len(codes)))


def metadata_view(text: str | None, lang: str | None, source: str | None) -> np.ndarray:
    """Size, lines, marks and capitals of the page, with its language and source."""
    text = text or ""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    capitals = np.count_nonzero(_CAPITALS[np.minimum(points, len(_CAPITALS) - 1)])
    n, words, lines = max(1, len(text)), max(1, text.count(" ")), text.count("\n") + 1
    bars, stops = text.count("|"), text.count(".") + text.count(",")
    numbers = [np.log(n), np.log(lines), np.log(n / lines), n / words / 10, 10 * stops / words,
               10 * bars / words, 10 * text.count("!") / words, 10 * capitals / n]
    groups = np.zeros(16)
    for value, start in ((lang, 0), (source, 8)):
        groups[start + sum((value or "?").encode()) % 8] = 1
    return np.concatenate([numbers, groups])


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    text, lang, source = (batch.column(n).to_pylist() for n in ("text", "lang", "source"))
    return (np.array([content_view(t) for t in text]).reshape(-1, PATTERNS),
            np.array([metadata_view(*row) for row in zip(text, lang, source)]).reshape(-1, 24))


def most_sure(docs: DataFrame, models: list[np.ndarray], counts: tuple[int, int],
              closed: list[np.ndarray]) -> dict[tuple[int, int], list[tuple[float, int, bytes]]]:
    """The documents that each view's model is most sure of, by view and value.

    At most ``counts[value]`` each, as (minus certainty, doc_id, features of both views). Ids in
    ``closed[view]`` are passed over.
    """
    def merged(a: dict, b: dict) -> dict:
        return {key: heapq.nsmallest(counts[key[1]], a.get(key, []) + b.get(key, [])) for key in a.keys() | b.keys()}

    def best(batches):
        top = {}
        for batch in batches:
            ids, views = batch.column("doc_id").to_numpy(), _views(batch)
            rows = np.hstack(views).astype(np.float32)
            for view, (x, w) in enumerate(zip(views, models)):
                score = x @ w[:-1] + w[-1]
                free = ~np.isin(ids, closed[view]) & (np.abs(score) > 2.2)
                for value in (0, 1):
                    at = np.flatnonzero(free & ((score > 0) == bool(value)))
                    at = at[np.lexsort((ids[at], -np.abs(score[at])))[:counts[value]]]
                    top = merged(top, {(view, value): [(-abs(float(score[i])), int(ids[i]), rows[i].tobytes()) for i in at]})
        yield pa.RecordBatch.from_pydict({"top": pa.array([pickle.dumps(top)], pa.binary())})

    texts = docs.select("doc_id", "text", "lang", "source").filter("text <> '' AND doc_id IS NOT NULL")
    return texts.mapInArrow(best, "top binary").rdd.map(lambda r: pickle.loads(r.top)).treeReduce(merged)


def co_train(views: list[np.ndarray], labels: np.ndarray, ids: np.ndarray, propose: Callable,
             rounds: int = ROUNDS) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Weights and calibration of each view, and the combination of their log-odds.

    ``propose`` takes models, counts and closed ids, and answers like ``most_sure``.
    """
    held = np.arange(0, len(labels), 4)
    learnt = np.delete(np.arange(len(labels)), held)
    known = [(x[learnt], labels[learnt].astype(float)) for x in views]
    closed = [ids, ids]
    counts = tuple(int(SHARE_PER_ROUND * (labels == value).sum()) for value in (0, 1))
    for _ in range(rounds):
        found = propose([fit_logistic(x, y) for x, y in known], counts, closed)
        for (mine, value), texts in sorted(found.items()):
            if texts:
                rows = np.frombuffer(b"".join(t[2] for t in texts), np.float32).reshape(len(texts), -1).astype(float)
                x, y = known[1 - mine]
                own = rows[:, PATTERNS:] if mine == 0 else rows[:, :PATTERNS]
                known[1 - mine] = np.vstack([x, own]), np.append(y, np.full(len(texts), float(value)))
                closed[mine] = np.append(closed[mine], [t[1] for t in texts])
    out, odds = [], []
    for x, own in zip(views, known):
        w = fit_logistic(*own)
        margin = x[held] @ w[:-1] + w[-1]
        out.append((w, fit_logistic(margin[:, None], labels[held].astype(float), penalty=0.1)))
        odds.append(out[-1][1][0] * margin + out[-1][1][1])
    return out, fit_logistic(np.column_stack(odds), labels[held].astype(float), penalty=0.1)


def quality_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = 5) -> DataFrame:
    """Add quality, content_quality and metadata_quality (0 to 1) to docs.

    docs need doc_id, text, lang and source; labels have doc_id and quality (0 or 1).
    The fit takes at most ``max_labelled`` labelled texts, and all others as unlabelled ones.
    """
    known = bounded_sample(labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")),
                           max_labelled, seed)
    columns = ["doc_id", "text", "lang", "source"]

    def features(batches):
        for batch in batches:
            content, metadata = _views(batch)
            rows = np.hstack([content, metadata]).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "label": batch.column("label"),
                                              "features": pa.array([r.tobytes() for r in rows], pa.binary())})

    # The sample is bounded, so its ids can be sent to every task.
    sample = (docs.select(*columns).filter("text <> ''").join(F.broadcast(known), "doc_id").select(*columns, "label")
              .mapInArrow(features, "doc_id long, label int, features binary").toArrow().sort_by("doc_id"))
    label = sample["label"].to_numpy()
    names = ["content_quality", "metadata_quality", "quality"]
    if not ((label == 0).sum() > 3 and (label == 1).sum() > 3):
        return docs.withColumns({n: F.when(F.length("text") > 0, 1.0).otherwise(0.0) for n in names})
    rows = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(len(label), -1).astype(float)
    models, together = co_train([rows[:, :PATTERNS], rows[:, PATTERNS:]], label, sample["doc_id"].to_numpy(),
                                lambda *asked: most_sure(docs, *asked))

    def score(batch):
        empty = np.array([not t for t in batch.column("text").to_pylist()], bool)
        odds = [c[0] * (x @ w[:-1] + w[-1]) + c[1] for x, (w, c) in zip(_views(batch), models)]
        values = [sigmoid(o) for o in (*odds, together[0] * odds[0] + together[1] * odds[1] + together[2])]
        return {n: np.where(empty, 0.0, v) for n, v in zip(names, values)}

    return scored(docs, score, names)
