"""Texts of Arrow batches as flat byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and the bounds of each
    text in them (one more than there are texts). Nulls are empty texts."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in parts of about ``most`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = sizes[first - 1] if first else 0
            after = max(first + 1, int(np.searchsorted(sizes, before + most, "right")))
            yield batch.slice(first, after - first)
            first = after


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


BASE = np.uint64(0x9E3779B97F4A7C15)


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base)]), dtype=np.uint64)[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that every part of them can be used."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)
WHITE_BYTES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class RangeHashes:
    """64-bit hashes of any ranges of ``data``; equal bytes have equal hashes anywhere."""

    def __init__(self, data: np.ndarray):
        scale = powers(len(data) + 1)
        self.total = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * scale[:-1], dtype=np.uint64)])
        self.back = powers(len(data) + 1, np.uint64(pow(int(BASE), -1, 1 << 64)))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.back[starts])

    def every(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each place on."""
        n = max(len(self.total) - size, 0)
        return mixed((self.total[size:size + n] - self.total[:n]) * self.back[:n])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (of bytes that are no ASCII white space) of all
    texts, and the bounds of each text in them."""
    inner = np.concatenate([[False], ~WHITE_BYTES[data], [False]])
    starts = inner[1:-1] & ~inner[:-2]
    ends = inner[1:-1] & ~inner[2:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    starts[edge] |= inner[1:-1][edge]
    ends[edge - 1] |= inner[1:-1][edge - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return RangeHashes(data)(starts, ends), np.searchsorted(starts, bounds)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` neighbours, in order; shorter by ``size`` - 1."""
    n = max(len(hashes) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(size + 1, np.uint64(0xD6E8FEB86659FD93))[1:]):
        out += hashes[k:k + n] * factor
    return mixed(out)
