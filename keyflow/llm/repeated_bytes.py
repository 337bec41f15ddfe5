"""Remove strings of bytes that an earlier document already has.

Every string of 50 bytes holds an anchor, 16 bytes chosen by their content, and equal
strings hold equal anchors. Neighbouring strings with one anchor form a stretch. The
search narrows in steps: documents that share an anchor; stretches that are equal as a
whole, which settles the inside of copied passages; and only for stretches at the ends
of copies, each string by itself, if what surrounds the anchor is shared too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyflow.llm.arrays import RangeHashes, flat_texts, slices
from keyflow.llm.recurring import anchors, recurring
from keyflow.llm.storage import stored_by

STRING_BYTES, ANCHOR_BYTES = 50, 16


def _known(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    value = batch[name][row]
    return value.values.to_numpy().view(np.uint64) if value.is_valid else np.zeros(0, np.uint64)


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to its ``last``."""
    counts = last - first + 1
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Stretches:
    """The stretches of one text: ``first`` and ``last`` start of their strings, and the
    hashes of their ``anchor`` and of their ``whole`` bytes."""

    def __init__(self, hashes: RangeHashes, grams: np.ndarray, start: int, end: int, size: int):
        self.hashes, self.start, self.size = hashes, start, size
        chosen = anchors(grams[start:end - ANCHOR_BYTES + 1] if end - start >= size else grams[:0], size - ANCHOR_BYTES + 1)
        cuts = np.flatnonzero(np.diff(chosen))
        self.first = np.concatenate([[0], cuts + 1])[:len(chosen)]
        self.last = np.concatenate([cuts, [len(chosen) - 1]])[:len(self.first)]
        self.place = chosen[self.first]
        self.anchor = grams[start + self.place]
        self.whole = hashes(start + self.first, start + self.last + size)

    def starts(self, wanted: np.ndarray) -> np.ndarray:
        """The starts of all strings of the ``wanted`` stretches."""
        return _spread(self.first[wanted], self.last[wanted])

    def halves(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``wanted`` stretches, cut into strings that reach far before the anchor and
        the others, which reach far behind it: first and last starts, and the hash of
        the bytes around the anchor that all strings of the half hold."""
        first, last, place = self.first[wanted], self.last[wanted], self.place[wanted]
        reach = (self.size - ANCHOR_BYTES) // 2
        before, behind = first <= place - reach, last > place - reach
        at = self.start + np.concatenate([place[before] - reach, place[behind]])
        ends = self.start + np.concatenate([place[before] + ANCHOR_BYTES, place[behind] - reach + 1 + self.size])
        return (np.concatenate([first[before], np.maximum(first, place - reach + 1)[behind]]),
                np.concatenate([np.minimum(last, place - reach)[before], last[behind]]), self.hashes(at, ends))

    def strings(self, starts: np.ndarray) -> np.ndarray:
        return self.hashes(self.start + starts, self.start + starts + self.size)


def _stretches(batch: pa.RecordBatch, size: int) -> Iterator[Stretches]:
    data, bounds = flat_texts(batch["text"])
    hashes = RangeHashes(data)
    grams = hashes.every(ANCHOR_BYTES)
    return (Stretches(hashes, grams, a, b, size) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))


def _anchors(size: int):
    return lambda batch: [np.unique(s.anchor) for s in _stretches(batch, size)]


def _shared_stretches(size: int):
    return lambda batch: [np.unique(s.whole[np.isin(s.anchor, _known(batch, "anchors", i))])
                          for i, s in enumerate(_stretches(batch, size))]


def _open(batch: pa.RecordBatch, i: int, s: Stretches) -> np.ndarray:
    return np.isin(s.anchor, _known(batch, "anchors", i)) & ~np.isin(s.whole, _known(batch, "copied", i))


def _open_halves(size: int):
    return lambda batch: [np.unique(s.halves(_open(batch, i, s))[2]) for i, s in enumerate(_stretches(batch, size))]


def _open_strings(size: int):
    def hasher(batch: pa.RecordBatch) -> list[np.ndarray]:
        found = []
        for i, s in enumerate(_stretches(batch, size)):
            first, last, around = s.halves(_open(batch, i, s))
            shared = np.isin(around, _known(batch, "ends", i))
            found.append(np.unique(s.strings(_spread(first[shared], last[shared]))))
        return found
    return hasher


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = flat_texts(batch["text"])
            rows = []
            hit = [i for i in range(batch.num_rows) if batch["copied"][i].is_valid or batch["strings"][i].is_valid]
            found = dict(zip(hit, _stretches(batch.take(pa.array(hit, pa.int64())), size)))
            for i, key in enumerate(batch["doc_id"].to_pylist()):
                text = data[bounds[i]:bounds[i + 1]]
                edges = np.zeros(len(text) + 1, np.int64)
                if i in found:
                    s = found[i]
                    starts = s.starts(np.isin(s.whole, _known(batch, "copied", i)))
                    every = np.arange(max(len(text) - size + 1, 0))
                    starts = np.union1d(starts, every[np.isin(s.strings(every), _known(batch, "strings", i))])
                    edges[starts] += 1
                    edges[starts + size] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((key, len(text), int(gone.sum()), spans, text[~gone].tobytes() if spans else text.tobytes()))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], [x.split()[0] for x in RESULT.split(", ")])
    return run


def without_repeated_bytes(docs: DataFrame, size: int = STRING_BYTES) -> DataFrame:
    """Remove each byte covered by ``size`` bytes that also stand in a document with a
    smaller ``doc_id``, as the texts are at first.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the UTF-8 bytes left, in which a
    character may have been cut. A null text is empty; rows that share a ``doc_id`` are
    one document; a row without one stays whole.
    """
    # The texts are dealt once; from then on only hashes move.
    texts = stored_by(docs.select("doc_id", "text").repartition("doc_id"), "doc_id", "texts")
    shared = stored_by(recurring(texts, _anchors(size), earlier=False).withColumnRenamed("hashes", "anchors"), "doc_id", "anchors")
    suspects = texts.join(shared, "doc_id")
    copied = stored_by(recurring(suspects, _shared_stretches(size), earlier=True).withColumnRenamed("hashes", "copied"), "doc_id", "copied")
    known = suspects.join(copied, "doc_id", "left")
    ends = stored_by(recurring(known, _open_halves(size), earlier=False).withColumnRenamed("hashes", "ends"), "doc_id", "ends")
    strings = recurring(known.join(ends, "doc_id"), _open_strings(size), earlier=True).withColumnRenamed("hashes", "strings")
    found = copied.join(strings, "doc_id", "full")
    return texts.join(found, "doc_id", "left").mapInArrow(_remove(size), RESULT)
