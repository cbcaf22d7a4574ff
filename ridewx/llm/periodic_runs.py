"""Periodic runs of words: stretches in which the same words return at a fixed distance.

Periods of a few words are found by comparing words directly. Longer ones are found scale by
scale, with doubling widths. At each scale a hash selects a few positions such that equal
surroundings are selected alike (a string synchronising set). If a run's period lies between
the width and its double, some selected position returns one period later with the same surroundings.
Such pairs propose periods, and the run around each is traced word by word. Regions that
repeat with a much smaller period are left out of the selection, as smaller scales have covered them.
All texts of a batch are searched together in time near-proportional to their words.

A word is anything between ASCII white space. A run has at least ``MIN_WORDS`` words and
``MIN_PERIODS`` periods, and no neighbouring word extends it. Null and empty texts have no
words and no runs. Rows are independent, so repeated rows give repeated results. Output
columns replace input columns of the same name; others pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ridewx.llm.byte_bpe import _blocks
from ridewx.llm.shingles import mixed

MIN_WORDS = 6
MIN_PERIODS = 4
# Periods below this number of words, a power of two, are found by direct comparison.
DIRECT = 8

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) without those of a multiple of another's period on the same words."""
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    return runs[~again]


def _direct_runs(words: np.ndarray, period: int) -> np.ndarray:
    """All stretches of at least MIN_PERIODS periods of exactly this length."""
    same = np.zeros(len(words) + 1, bool)
    same[1:-period] = words[:-period] == words[period:]
    edges = np.flatnonzero(same[1:] != same[:-1])
    runs = np.column_stack([edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period)])
    return runs[runs[:, 1] - runs[:, 0] >= MIN_PERIODS * period]


def _windows_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width`` ones after it; width is a power of two."""
    least, reach = values, 1
    while reach < width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:-1], least[1:])


def _periodic(size: int, width: int, runs: np.ndarray) -> np.ndarray:
    """Positions where the next ``width`` words repeat with at most a fourth of it as period."""
    runs = runs[(runs[:, 2] * MIN_PERIODS <= width) & (runs[:, 1] - runs[:, 0] >= width)]
    change = np.bincount(runs[:, 0], minlength=size + 1) - np.bincount(runs[:, 1] - width + 1, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _traced(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, width: int) -> np.ndarray:
    """The first position from ``at``, going up or down, whose word is not the one a period later."""
    at, going = at.copy(), np.arange(len(at))
    ahead = step * np.arange(width)
    while len(going):
        here = at[going, None] + ahead
        there = here + period[going, None]
        inside = (here >= 0) & (there < len(words))
        same = inside & (words[np.where(inside, here, 0)] == words[np.where(inside, there, 0)])
        whole = same.all(axis=1)
        at[going] += step * np.where(whole, width, same.argmin(axis=1))
        going = going[whole]
    return at


def _runs_at_scale(words: np.ndarray, names: np.ndarray, wide_names: np.ndarray, width: int, runs: np.ndarray) -> np.ndarray:
    """Runs with periods from ``width`` to below its double.

    ``names`` are hashes of the ``width`` words at each position, ``wide_names`` of twice as many.
    """
    omitted = _periodic(len(names), width, runs)
    ranks = np.where(omitted, np.uint64(2**64 - 1), names)
    least = _windows_least(ranks, width)[:len(wide_names)]
    chosen = np.flatnonzero(((least == ranks[:len(least)]) | (least == ranks[width:width + len(least)])) & (least < 2**64 - 1))
    # Neighbours in order of surroundings, then position.
    chosen = chosen[np.argsort(wide_names[chosen], kind="stable")]
    apart = np.diff(chosen)
    paired = (wide_names[chosen[1:]] == wide_names[chosen[:-1]]) & (apart >= width) & (apart < 2 * width)
    start, period = chosen[:-1][paired], apart[paired]
    if not len(start):
        return np.empty((0, 3), np.int64)
    # One proposal for each unbroken series with the same period.
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    cut = (np.diff(period) != 0) | (np.diff(start) > 2 * width)
    last, start, period = start[np.append(cut, True)], start[np.append(True, cut)], period[np.append(True, cut)]
    end = _traced(words, last, period, 1, width) + period
    start = _traced(words, start, period, -1, width) + 1
    found = np.column_stack([start, end, period])
    return np.unique(found[end - start >= MIN_PERIODS * period], axis=0)


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) by start and period, in texts of the given lengths laid end to end.

    ``words`` are numbers from 0. Positions count from the first word of the first text.
    """
    # A number of its own after each text keeps runs from crossing over.
    ends = np.cumsum(lengths)
    words = np.insert(words.astype(np.int64), ends, -1 - np.arange(len(lengths)))
    place = np.arange(len(words)) - np.repeat(np.arange(len(lengths)), lengths + 1)
    found = [np.empty((0, 3), np.int64)]
    small = [_direct_runs(words, p) for p in range(1, min(DIRECT, len(words)))]
    runs = _smallest_periods(np.concatenate([*found, *small]))
    size, width = lengths + 1, DIRECT
    while True:
        # Only texts long enough for a run at this scale go on.
        long = size > MIN_PERIODS * width
        if not long.any():
            break
        if not long.all():
            kept = np.repeat(long, size)
            runs_kept = runs[kept[runs[:, 0]]]
            found.append(_placed(runs, place))
            moved = np.cumsum(kept) - 1
            runs = np.column_stack([moved[runs_kept[:, 0]], moved[runs_kept[:, 1] - 1] + 1, runs_kept[:, 2]])
            words, place, size = words[kept], place[kept], size[long]
        names = mixed(words.astype(np.uint64))
        reach = 1
        while reach < 2 * width:
            narrow = names
            names = mixed(names[:-reach] * np.uint64(0x9E3779B97F4A7C15) + names[reach:])
            reach *= 2
        runs = np.concatenate([runs, _runs_at_scale(words, narrow, names, width, runs)])
        width *= 2
    found.append(_placed(runs, place))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] - runs[:, 0] >= MIN_WORDS]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _placed(runs: np.ndarray, place: np.ndarray) -> np.ndarray:
    return np.column_stack([place[runs[:, 0]], place[runs[:, 1] - 1] + 1, runs[:, 2]])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and how many each text has."""
    split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words = split.flatten()
    filled = pc.not_equal(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])
    return words.filter(filled), np.diff(before[ends])


def _searched(block: pa.RecordBatch, text: str, runs: str, collapsed: str) -> pa.RecordBatch:
    words, lengths = _words(block.column(text))
    found = find_runs(words.dictionary_encode().indices.to_numpy(), lengths)
    ends = np.cumsum(lengths)
    owner = np.searchsorted(ends, found[:, 0], "right")
    per_text = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(lengths)))]).astype(np.int32)
    listed = pa.StructArray.from_arrays(
        [pa.array(found[:, 0] - (ends - lengths)[owner]), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])],
        ["start", "length", "period"])
    # What follows a run's first period is a repeat.
    change = (np.bincount(found[:, 0] + found[:, 2], minlength=len(words) + 1) - np.bincount(found[:, 1], minlength=len(words) + 1))
    kept = np.cumsum(change[:len(words)]) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
    rest = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), words.filter(pa.array(kept)))
    own = {n: c for n, c in zip(block.schema.names, block.columns) if n not in (runs, collapsed)}
    return pa.RecordBatch.from_pydict({**own, runs: pa.ListArray.from_arrays(pa.array(per_text), listed),
                                       collapsed: pc.binary_join(rest, " ")})


def periodic_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add each text's runs (start, length, period in words) and the text without their repeats.

    The runs are ordered by start and period. The shortened text keeps the first period of each run
    and joins its words by one space.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch, text, 1):
                yield _searched(block, text, runs, collapsed)

    return docs.mapInArrow(search, T.StructType([f for f in docs.schema.fields if f.name not in (runs, collapsed)]
                                                + [T.StructField(runs, RUNS), T.StructField(collapsed, T.StringType())]))
