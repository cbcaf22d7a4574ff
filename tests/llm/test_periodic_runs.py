"""Periodic runs against a comparison of all word pairs at every distance. All texts are made up."""

import random
import re

import numpy as np
import pytest

from ridewx.llm.periodic_runs import find_runs, periodic_runs


def all_runs(words):
    """Every run (start, end, period) of six words and four periods, by trying each period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([0, 1, 5, 6, 30, 100, 700]))]
    for _ in range(rng.randint(0, 5)):  # runs within runs, and runs that touch
        if words:
            start, period = rng.randrange(len(words)), rng.randint(1, max(1, len(words) // 4))
            for i in range(start + period, min(len(words), start + rng.randint(1, 8) * period)):
                words[i] = words[i - period]
    return words


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_trying_every_period(seed):
    rng = random.Random(seed)
    texts = [made_up_words(rng) for _ in range(120)]
    expected, before = [], 0
    for words in texts:
        expected += [(s + before, e + before, p) for s, e, p in all_runs(words)]
        before += len(words)
    found = find_runs(np.array(sum(texts, []), np.int64), np.array([len(t) for t in texts]))
    assert [tuple(r) for r in found.tolist()] == sorted(expected, key=lambda r: (r[0], r[2]))
    assert len(expected) > 50


def test_a_long_period_with_a_periodic_part_is_found():
    part = np.array([1] * 300 + [2, 3, 4] * 50 + [5])
    words = np.concatenate([[9], np.tile(part, 6), [8]])
    found = find_runs(words, np.array([len(words)])).tolist()
    assert [1, len(words) - 1, len(part)] in found and len(found) == 13


def test_texts_lose_their_repeats_and_keep_other_columns(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, " \t ", "c"), (4, "x " * 5, "d"), (5, " go  on\n" * 4 + "end", "e"), (5, "go on " * 4 + "end", "e"),
            (6, "start " + "ha " * 9 + "stop here", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs(docs.selectExpr("*", "runs AS note")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.collapsed, [tuple(x) for x in r.runs]) for r in found] == [
        (1, "", []), (2, "", []), (3, "", []), (4, "x x x x x", []), (5, "go on end", [(0, 8, 2)]), (5, "go on end", [(0, 8, 2)]),
        (6, "start ha stop here", [(1, 9, 1)])]
    assert [r.note for r in found] == ["a", "b", "c", "d", "e", "e", "f"]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_a_very_long_text(spark):
    rng = random.Random(3)
    phrase = " ".join(str(rng.randrange(10**6)) for _ in range(9_000))
    text = "begin " + " ".join([phrase] * 12) + " end"
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 108_000, 9_000)]
    assert row.collapsed == f"begin {phrase} end" and len(re.findall(r"\S+", row.collapsed)) == 9_002
