"""Finds stretches of a text that repeat the same words over and over, and collapses them.

A run is a stretch of words with a smallest period, such as "go on go on go on" (period 2),
that no neighbouring word extends. The words of many texts are sorted together into one
enhanced suffix array (suffix order, its inverse and common prefix lengths); words of
different texts never count as equal. Each interval of suffixes with a common prefix of p
words is examined by its smaller children only: if the suffix p words further on (or back)
lies in another child of the interval, the two make a square, a stretch of p words that
occurs twice in a row and ends its run. Squares are rotated to the left to find where their
runs begin, and those with the same ends are merged. No tree is built: numpy handles all
intervals of a batch at once, in O(n log n) steps for n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.workspace import free_name
from trialframe.session import ship_package

MIN_LENGTH = 6
MIN_PERIODS = 4
#: Bytes of text whose words share one suffix array; a longer text has one of its own.
BATCH_BYTES = 1_000_000


def suffix_ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and each one's rank by its first 1, 2, 4, ... symbols.

    The last ranks are all different and so invert the order. Equal ranks mean equal symbols
    up to that length. Each array has one more place, -1, for what lies beyond the end.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    slots, keys, suffixes = np.arange(n), symbols[order], order
    rank, levels, reach = np.full(n + 1, -1), [], 1
    while True:
        begins = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffixes] = slots[np.maximum.accumulate(np.where(begins, np.arange(len(keys)), 0))]
        levels.append(rank.copy())
        shared = ~(begins & np.r_[begins[1:], True])
        if not shared.any():
            return order, levels
        # only suffixes that share their rank are sorted again, each group within its slots
        slots, suffixes = slots[shared], suffixes[shared]
        keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + reach, n)] + 1
        resorted = np.argsort(keys, kind="stable")
        keys, suffixes = keys[resorted], suffixes[resorted]
        order[slots] = suffixes
        reach *= 2


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Symbols that each suffix shares with the one before it in the order; 0 at both ends."""
    n = len(order)
    shared = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    left, right = order[at - 1], order[at]
    for t in reversed(range(len(levels))):
        more = (levels[t][left] == levels[t][right]) << t
        left, right = left + more, right + more
    shared[at] = right - order[at]
    return shared


def interval_bounds(shared: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary in ``at`` between two suffixes, the first slot of the children to its left
    and the slot after the child to its right, within the interval of its common prefix."""
    depth = shared[at]
    gaps = np.flatnonzero(shared == 0)
    minima = [shared]
    while 1 << len(minima) <= np.diff(gaps).max():
        half, last = 1 << (len(minima) - 1), minima[-1]
        minima.append(np.minimum(last, np.r_[last[half:], np.zeros(half, np.int64)]))
    low, high = at - 1, at + 1
    for t in reversed(range(len(minima))):
        low = low - ((minima[t][np.maximum(low - (1 << t) + 1, 0)] >= depth) << t)
        high = high + ((minima[t][np.minimum(high, len(shared) - 1)] > depth) << t)
    return low, high


def squares(order: np.ndarray, levels: list[np.ndarray], shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of the squares that end their runs."""
    place, n = levels[-1], len(order)
    at = np.flatnonzero(shared)
    low, high = interval_bounds(shared, at) if len(at) else (at, at)
    left_smaller = at - low < high - at
    begin, end = np.where(left_smaller, low, at), np.where(left_smaller, at, high)
    other_begin, other_end = np.where(left_smaller, at, low), np.where(left_smaller, high, at)
    sizes = end - begin
    node = np.repeat(np.arange(len(at)), sizes)
    suffixes = order[np.arange(len(node)) - np.repeat(sizes.cumsum() - sizes, sizes) + begin[node]]
    period = shared[at][node]
    found = []
    for step in (period, -period):
        there = place[np.clip(suffixes + step, -1, n)]
        square = (there >= other_begin[node]) & (there < other_end[node])
        found.append((np.minimum(suffixes, suffixes + step)[square], period[square]))
    starts, periods = zip(*found)
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(symbols: np.ndarray, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs with at least ``min_length`` symbols and ``min_periods``
    periods, by start and period."""
    if not len(symbols):
        return np.empty((0, 3), np.int64)
    order, levels = suffix_ranks(symbols)
    start, period = squares(order, levels, common_prefixes(order, levels))
    end = start + 2 * period
    for t in reversed(range(len(levels))):
        back = start - (1 << t)
        same = (back >= 0) & (levels[t][np.maximum(back, 0)] == levels[t][np.maximum(back + period, 0)])
        start = np.where(same, back, start)
    length = end - start
    kept = length >= np.maximum(min_length, min_periods * period)
    runs = np.stack([start, length, period], 1)[kept]
    # a run is also found with multiples of its period: keep the smallest
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)][: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(texts: pa.Array, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> pa.StructArray:
    """(runs, collapsed) of each text; words lie between ASCII white space."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    text_of, words = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
    filled = pc.greater(pc.binary_length(words), 0)
    text_of, words = text_of[filled.to_numpy(zero_copy_only=False)], words.filter(filled)
    codes = words.dictionary_encode()
    symbols = text_of * (len(codes.dictionary) + 1) + codes.indices.to_numpy()
    runs = find_runs(symbols, min_length, min_periods)
    start, length, period = runs.T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = change.cumsum()[:-1] == 0
    edges = np.arange(len(texts) + 1)
    offsets = pa.array(np.searchsorted(text_of[kept], edges).astype(np.int32))
    collapsed = pc.binary_join(pa.ListArray.from_arrays(offsets, words.filter(pa.array(kept))), " ")
    first_word = np.searchsorted(text_of, edges)
    run_text = text_of[start]
    fields = [pa.array(start - first_word[run_text]), pa.array(length), pa.array(period)]
    rows = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    offsets = pa.array(np.searchsorted(run_text, edges).astype(np.int32))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, rows), collapsed], ["runs", "collapsed"])


def _batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of at least one text and, if there are more, at most ``BATCH_BYTES``."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + BATCH_BYTES, side="right")))
        yield texts.slice(at, upto - at)
        at = upto


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Adds ``runs``, the periodic runs of each ``text``, and ``collapsed``, its words without what
    follows the first period of any run, joined by blanks.

    A run is (start, length, period) in words, ordered by start and period. NULL and empty texts
    have no runs and collapse to an empty text. Texts are never cut: memory grows with the
    longest one, by about 200 bytes a word. Rows are judged one by one, so repeated rows get equal
    results. Columns named ``runs`` or ``collapsed`` are replaced, all others are kept.
    """
    ship_package(docs.sparkSession)

    def found(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            parts = [collapse(part, min_length, min_periods) for part in _batches(texts)]
            yield pa.concat_arrays(parts)

    kind = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
    both = free_name(docs, "found")
    return docs.withColumn(both, F.arrow_udf(found, kind)(F.col("text"))).withColumns(
        {"runs": F.col(f"{both}.runs"), "collapsed": F.col(f"{both}.collapsed")}
    ).drop(both)
