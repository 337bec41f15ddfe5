"""Stretches of words that repeat with a fixed period, and texts without the repeats.

The words of a part of the corpus form one string. Its suffixes are sorted by prefixes of
2, 4, 8, ... words, so each aligned block of that many words knows the range of suffixes that
start with it. A wavelet tree over the suffix array gives the block's nearest occurrence on
either side. A run holds a whole block of at least its period, whose nearest occurrence then lies
exactly one period away: the distances are the candidate periods. Neighbouring blocks
with the same distance form a progression, which is compared word by word only at its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyflow.llm.arrays import slices

TEXT_PART = 1 << 20
LEAST_WORDS = 6
LEAST_PERIODS = 4


def _wavelet_levels(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The levels of a wavelet tree, from the highest bit of ``values`` down: the bit, and how
    many values without it stand before each place. Only one level is held at a time."""
    for bit in reversed(range(int(values.max()).bit_length())):
        without = (values >> bit & 1) == 0
        yield bit, np.concatenate([[0], np.cumsum(without, dtype=np.int32)])
        values = np.concatenate([values[without], values[~without]])


def count_below(values: np.ndarray, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many of ``values[low:high]`` are smaller than ``limit``, for many ranges at once."""
    count = np.zeros(len(low), np.int64)
    for bit, zeros in _wavelet_levels(values):
        low_zeros, high_zeros = zeros[low], zeros[high]
        up = (limit >> bit & 1) == 1
        count += np.where(up, high_zeros - low_zeros, 0)
        low = np.where(up, zeros[-1] + low - low_zeros, low_zeros)
        high = np.where(up, zeros[-1] + high - high_zeros, high_zeros)
    return count


def nth_smallest(values: np.ndarray, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """The value that ``nth`` values of ``values[low:high]`` precede, for many ranges at once."""
    found = np.zeros(len(low), np.int64)
    for bit, zeros in _wavelet_levels(values):
        low_zeros, high_zeros = zeros[low], zeros[high]
        up = nth >= high_zeros - low_zeros
        nth = np.where(up, nth - (high_zeros - low_zeros), nth)
        found += up.astype(np.int64) << bit
        low = np.where(up, zeros[-1] + low - low_zeros, low_zeros)
        high = np.where(up, zeros[-1] + high - high_zeros, high_zeros)
    return found


def _blocks(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``words``, and the blocks that may lie in a run.

    Each block is a column: start, size, and bounds of the suffixes that start with it.
    ``longest`` is the most words between two separators, which occur once each.
    """
    _, owner, counts = np.unique(words, return_inverse=True, return_counts=True)
    # The suffixes that share a prefix stand together from place ``rank`` on.
    rank, shared = (np.cumsum(counts) - counts)[owner], counts[owner]
    blocks, size = [], 1
    while size <= longest // 2:
        among = np.flatnonzero(shared > 1)
        if not len(among):
            break
        key = rank[among] * len(words) + rank[among + size]
        order = np.argsort(key)
        among, key = among[order], key[order]
        before, at = rank[among], np.arange(len(among))
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        old = np.maximum.accumulate(np.where(np.concatenate([[True], before[1:] != before[:-1]]), at, 0))
        sizes = np.diff(np.append(new, len(among)))
        rank[among] = before + np.repeat(new, sizes) - old
        shared[among] = np.repeat(sizes, sizes)
        size *= 2
        starts = np.arange(0, len(words) - size, size)
        starts = starts[shared[starts] > 1]
        # A block in a run with a period of half its size or more has its first word again after that.
        inside = np.lib.stride_tricks.sliding_window_view(words, size)[starts, size // 2:]
        starts = starts[(inside == words[starts][:, None]).any(1)]
        blocks.append([starts, np.full(len(starts), size), rank[starts], rank[starts] + shared[starts]])
    return np.argsort(rank, kind="stable"), np.concatenate([np.zeros((4, 0), np.int64), *blocks], 1)


def _matching(words: np.ndarray, at: np.ndarray, shift: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, equal those ``shift`` later."""
    length, width = np.zeros(len(at), np.int64), 8
    open_ = np.arange(len(at))
    while len(open_):
        places = at[open_, None] + step * (length[open_, None] + np.arange(width))
        same = words[np.clip(places, 0, len(words) - 1)] == words[np.clip(places + shift[open_, None], 0, len(words) - 1)]
        whole = same.all(1)
        length[open_] += np.where(whole, width, same.argmin(1))
        open_, width = open_[whole], 2 * width
    return length


def find_runs(words: np.ndarray, longest: int, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """The runs in ``words``, as columns of start, length and period, in this order.

    ``words`` starts and ends with a separator and has one between any two texts; each
    separator occurs once. ``longest`` is the length of the longest text.
    """
    suffixes, (at, size, low, high) = _blocks(words, longest)
    if not len(at):
        return np.zeros((3, 0), np.int64)
    here = count_below(suffixes, low, high, at)
    after, before = np.flatnonzero(here + 1 < high - low), np.flatnonzero(here > 0)
    both = np.concatenate([after, before])
    beside = np.concatenate([here[after] + 1, here[before] - 1])
    other = nth_smallest(suffixes, low[both], high[both], beside)
    start, period, size = np.minimum(at[both], other), np.abs(other - at[both]), size[both]
    # Longer periods need longer blocks; shorter ones were found with shorter blocks.
    near = (period < size) & (2 * period >= size)
    order = np.lexsort((start[near], period[near]))
    start, period, size = start[near][order], period[near][order], size[near][order]
    if not len(start):
        return np.zeros((3, 0), np.int64)
    first = np.flatnonzero(np.concatenate([[True], (period[1:] != period[:-1]) | (start[1:] > start[:-1] + size[:-1])]))
    last = np.append(first[1:], len(start)) - 1
    start, end, period = start[first], start[last] + size[last], period[first]
    start = start - _matching(words, start - 1, period, -1)
    end = end + _matching(words, end, period, 1)
    length = end - start + period
    runs = np.stack([start, length, period])[:, length >= np.maximum(least_words, least_periods * period)]
    return np.unique(runs, axis=1)


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


RUNS = "runs array<struct<start:long,length:long,period:long>>"


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every whole text of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space and numbered from 0. A run is a stretch of at
    least six words and four periods that no neighbouring word continues; ``period`` is its smallest.
    Returns ``doc_id``, ``n_words``, ``runs`` by start, then period, and ``collapsed``: the
    words, joined by single spaces, without those that a run has after its first period. A null or
    empty text has no words and an empty ``collapsed``; repeated rows each get a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=TEXT_PART):
            texts = [(text or b"").split() for text in part["text"].cast(pa.binary()).to_pylist()]
            sizes = np.array([len(words) for words in texts])
            numbers = _Numbers()
            # One separator before the first text and one after each; they are negative.
            bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
            string = np.empty(bounds[-1] + 1, np.int64)
            string[bounds] = -1 - np.arange(len(bounds))
            for a, words in zip(bounds.tolist(), texts):
                string[a + 1:a + 1 + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            start, length, period = find_runs(string, int(sizes.max()))
            owner = np.searchsorted(bounds, start, "right") - 1
            change = np.zeros(len(string) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            dropped = np.cumsum(change) > 0
            kept = [b" ".join(words) for words in texts]
            for i in np.unique(owner).tolist():
                kept[i] = b" ".join(w for w, gone in zip(texts[i], dropped[bounds[i] + 1:].tolist()) if not gone)
            places = pa.StructArray.from_arrays([pa.array(start - bounds[owner] - 1), pa.array(length), pa.array(period)],
                                                ["start", "length", "period"])
            edges = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(edges, places),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_words long, {RUNS}, collapsed string")
