"""Periodic runs of words: stretches that repeat their first words again and again.

The words of many texts lie end to end. Prefix doubling ranks the blocks of 1, 2,
4, ... words, so equal blocks form intervals of the suffix array. For each length
L, blocks on a grid ask for their next occurrence within the L words that follow.
Occurrences of a block so close to each other form an arithmetic progression, and
its step is the block's smallest period. A wavelet tree over the suffix array
answers these questions: the smallest position above a given one in an interval.

A run with a period of more than L/2 and at most L words that repeats at least
four times holds such a block and its next occurrence, whatever its start. So
each step is a candidate, which is then extended to both sides and kept if the
stretch is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grovewatch.llm.textarrays import mix, slices, text_buffer, word_hashes

#: A run is at least as long, in words and in periods.
MIN_WORDS, MIN_TIMES = 6, 4


class WaveletTree:
    """Range successor over a permutation of 0..n-1; each level splits the values by their next bit."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, int, np.ndarray]] = []
        for bit in range(max(len(values) - 1, 1).bit_length() - 1, -1, -1):
            high = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~high, out=zeros[1:])
            self.levels.append((bit, int(zeros[-1]), zeros))
            values = np.concatenate([values[~high], values[high]])

    def rank(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many entries of [low, high) are at most ``value``, which must be among them."""
        count = np.ones(len(low), np.int64)
        for bit, all_zeros, zeros in self.levels:
            a, b, one = zeros[low], zeros[high], (value >> bit & 1).astype(bool)
            count += np.where(one, b - a, 0)
            low, high = np.where(one, all_zeros + low - a, a), np.where(one, all_zeros + high - b, b)
        return count

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The entry of [low, high) with n smaller ones."""
        value = np.zeros(len(low), np.int64)
        for bit, all_zeros, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = n >= b - a
            n = np.where(one, n - (b - a), n)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, all_zeros + low - a, a), np.where(one, all_zeros + high - b, b)
        return value


def _rank_blocks(words: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, sorted as far as ``longest`` words, and the rank of each block of 1, 2, 4, ... words.

    A rank is the place of the first equal block in the array. Blocks that reach
    past the end of their text are equal to none.
    """
    order = np.argsort(words)
    new = np.ones(len(words), bool)
    new[1:] = np.diff(words[order].view(np.int64)) != 0
    rank = np.empty(len(words), np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(words)), 0))
    ranks, half = [rank], 1
    while half < longest:
        # Only groups of several equal blocks can still be split.
        alone = new & np.append(new[1:], True)
        slot = np.flatnonzero(~alone)
        if not len(slot):
            break
        at = order[slot]
        beyond = at + half
        inside = beyond < ends[at]
        second = np.where(inside, rank[np.minimum(beyond, len(words) - 1)], len(words) + at)
        keys = rank[at].astype(np.int64) * (2 * len(words)) + second
        by = np.argsort(keys, kind="stable")
        keys, at = keys[by], at[by]
        order[slot] = at
        new[slot[1:]] |= np.diff(keys) != 0
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(new[slot], slot, 0))
        ranks.append(rank)
        half *= 2
    return order, ranks


def _extend(ranks: list[np.ndarray], at: np.ndarray, step: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``at`` on, or before it, equal those ``step`` words further on."""
    length, last = np.zeros(len(at), np.int64), len(ranks[0]) - 1
    for k in range(len(ranks) - 1, -1, -1):
        open_ = np.arange(len(at))
        while len(open_):
            a = at[open_] + length[open_] if forward else at[open_] - length[open_] - (1 << k)
            b = a + step[open_]
            fits = (a >= 0) & (b <= last)
            open_, a, b = open_[fits], a[fits], b[fits]
            open_ = open_[ranks[k][a] == ranks[k][b]]
            length[open_] += 1 << k
            if k < len(ranks) - 1:
                break
    return length


def find_runs(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of each periodic run, by start; texts lie end to end and no run crosses their borders."""
    none = (np.empty(0, np.int64),) * 3
    if not len(hashes):
        return none
    n, ends = len(hashes), np.repeat(np.cumsum(counts), counts)
    # A word equals only words of its own text.
    own = mix(hashes + mix(np.repeat(np.arange(1, len(counts) + 1), counts)))
    order, ranks = _rank_blocks(own, ends, max(2, -(-int(counts.max()) // MIN_TIMES)))
    if len(ranks) < 2:
        return none
    # Blocks of two words that occur once hold no occurrence of a longer one either.
    size = np.bincount(ranks[1], minlength=n)
    repeated = size[ranks[1]] > 1
    place, slot = np.cumsum(repeated) - 1, np.concatenate([[0], np.cumsum(repeated[order])])
    tree = WaveletTree(place[order[repeated[order]]])
    position = np.flatnonzero(repeated)

    starts, periods = [], []
    for k in range(1, len(ranks)):
        block, grid = 1 << k, max(4, 1 << k - 1)
        size = np.bincount(ranks[k], minlength=n) if k > 1 else size
        at = np.arange(0, n, grid)
        at = at[size[ranks[k][at]] > 1]
        if not len(at):
            continue
        first = ranks[k][at]
        low, high = slot[first], slot[first + size[first]]
        before = tree.rank(low, high, place[at])
        more = before < high - low
        at, low, high, before = at[more], low[more], high[more], before[more]
        step = position[tree.nth(low, high, before)] - at
        good = (step <= block) & (step > (block // 2 if k > 1 else 0))
        at, step = at[good], step[good]
        # Neighbours with the same step lie in the same run if the blocks leave no gap.
        fresh = np.ones(len(at), bool)
        if grid <= block:
            fresh[1:] = (np.diff(at) != grid) | (np.diff(step) != 0)
        starts.append(at[fresh])
        periods.append(step[fresh])
    if not starts:
        return none
    at, period = np.concatenate(starts), np.concatenate(periods)
    back, on = _extend(ranks, at, period, False), _extend(ranks, at, period, True)
    length = back + on + period
    long = length >= np.maximum(MIN_WORDS, MIN_TIMES * period)
    found = np.unique(np.stack([at - back, period, length])[:, long], axis=1)
    return found[0], found[2], found[1]


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(text_buffer(batch.column(1))[1]):
            part = batch.slice(a, b - a)
            hashes, counts = word_hashes(part.column(1))
            start, length, period = find_runs(hashes, counts)
            after = np.cumsum(counts)
            text = np.searchsorted(after, start, "right")
            depth = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            keep = np.cumsum(depth[:-1]) == 0
            looped = np.bincount(text, minlength=b - a) > 0
            collapsed = []
            for i, raw in enumerate(part.column(1).cast(pa.large_binary()).to_pylist()):
                words = (raw or b"").split()
                collapsed.append(b" ".join(compress(words, keep[after[i] - counts[i] : after[i]].tolist()) if looped[i] else words))
            runs = pa.StructArray.from_arrays([pa.array(start - (after - counts)[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(b - a + 1)), pa.int32()), runs)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The periodic runs of each text, and the text with each run cut to its first period.

    A run is a stretch of at least six words whose smallest period fits in it
    four times or more and that no neighbouring word extends. Returns doc_id,
    n_words, runs (start, length, period; in words from 0, by start and period)
    and collapsed, the words left, joined by single blanks; one row for each row
    of ``docs``. Words are what white space parts, compared as they are. Null
    and empty texts have no words. Repeated rows, null identifiers and other
    columns change nothing. Texts are searched whole; a task holds about
    4 log2(n) bytes for each of the n words of its longest text.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(_run_rows, "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string")
