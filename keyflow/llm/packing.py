"""Pack tokenized documents into as few fixed-size sequences as possible.

Only the counts of piece lengths are needed to plan the packing, and there are no
more lengths than a sequence has tokens. So one small plan serves a corpus of any
size: pieces above a third of a sequence are matched in pairs, largest first, each
with the largest partner that fits; shorter pieces then go, largest first, into the
smallest gaps that take them. Each piece finds its place by its length and its rank
among the pieces of that length.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflow.llm.arrays import slices
from keyflow.llm.storage import stored

CAPACITY = 4096
END_OF_DOCUMENT = 1
MOST_WORDS = 600_000


# A comma or full stop between a letter and a space is a token of its own.
LONE_MARK = re.compile("(?<=[a-z])([.,]) ")


def _words(text: str) -> list[str]:
    """Parts whose ids make up the text's. The vocabulary only knows small letters, so
    capitals are lowered here already, which leaves fewer different words. Texts that may
    hold a special token, or the one letter that Python lowers by its place, stay as they are."""
    if "<|" not in text and "\u03a3" not in text:
        text = LONE_MARK.sub(r" \1 ", text.lower().replace("\n", " "))
    return text.replace("\n", " ").split(" ")


class WordTokens(dict):
    """The ids of words as little-endian bytes, kept between the texts of a process.

    The vocabulary drops white space and never joins what it separates, so a text's
    ids are those of its words. Words are encoded many at a time, with a special token
    between them that marks where each one ends.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = next(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.mark_id = self.tokenizer.token_to_id(self.mark)

    def learn(self, words: set[str]) -> None:
        if len(self) > MOST_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        odd = [w for w in new if self.mark in w]
        plain = [w for w in new if self.mark not in w] if odd else new
        for first in range(0, len(plain), 1000):
            group = plain[first:first + 1000]
            ids = np.array(self._ids(self.mark.join(group)), "<u4")
            ends = [*np.flatnonzero(ids == self.mark_id).tolist(), len(ids)]
            data, start = ids.tobytes(), 0
            for word, end in zip(group, ends, strict=True):
                self[word] = data[4 * start:4 * end]
                start = end + 1
        for word in odd:
            self[word] = np.array(self._ids(word), "<u4").tobytes()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids binary, part int, nth long"


def _cut_pieces(path: str, capacity: int, with_ids: bool):
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, known = TaskContext.get().partitionId(), Counter(), word_tokens(path)
        for batch in slices(batches):
            texts = [_words(t or "") for t in batch["text"].to_pylist()]
            known.learn(set().union(*texts))
            rows = []
            for key, words in zip(batch["doc_id"].to_pylist(), texts):
                ids = b"".join(map(known.__getitem__, words)) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((key, piece, start // 4, length, zlib.crc32(own), own if with_ids else None, part, seen[length]))
                    seen[length] += 1
            names = [x.split()[0] for x in PIECES.split(", ")]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
    return run


class Plan:
    """Places for all pieces, as runs of pieces of one length: from rank ``first`` on,
    ``per`` pieces stand side by side in each sequence from ``sequence`` on."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.placed: Counter = Counter()
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._match_large({n: c for n, c in counts.items() if 3 * n > capacity})
        for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
            self._fill_gaps(length, counts[length])
        self.table = np.array(sorted(self.runs), np.int64).reshape(-1, 5)

    def _put(self, length: int, per: int, sequence: int, count: int, offset: int) -> None:
        self.runs.append((length, self.placed[length], per, sequence, offset))
        self.placed[length] += per * count

    def _match_large(self, left: dict[int, int]) -> None:
        for length in sorted(left, reverse=True):
            while left[length]:
                fits = [n for n in left if left[n] and n + length <= self.capacity and (n < length or left[n] > 1)]
                partner = max(fits, default=0)
                if partner == length:
                    count = left[length] // 2
                    self._put(length, 2, self.sequences, count, 0)
                    left[length] -= 2 * count
                else:
                    count = min(left[length], left[partner]) if partner else left[length]
                    self._put(length, 1, self.sequences, count, 0)
                    left[length] -= count
                    if partner:
                        self._put(partner, 1, self.sequences, count, length)
                        left[partner] -= count
                self.gaps[self.capacity - length - partner].append((self.sequences, count))
                self.sequences += count

    def _fill_gaps(self, length: int, left: int) -> None:
        for gap in range(length, self.capacity + 1):
            if gap == self.capacity and left:
                count = -(-left // (gap // length))
                self.gaps[gap].append((self.sequences, count))
                self.sequences += count
            while left and self.gaps[gap]:
                sequence, count = self.gaps[gap].pop()
                per = min(gap // length, left)
                used = min(count, left // per)
                self._put(length, per, sequence, used, self.capacity - gap)
                left -= per * used
                self.gaps[gap - per * length].append((sequence, used))
                if count > used:
                    self.gaps[gap].append((sequence + used, count - used))
            if not left:
                return

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        run = np.searchsorted(self.table[:, 0] << 44 | self.table[:, 1], length << 44 | rank, "right") - 1
        _, first, per, sequence, offset = self.table[run].T
        return sequence + (rank - first) // per, offset + (rank - first) % per * length


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    A document is its ids, without special tokens, and an end token; one that is longer
    than a sequence is cut into full pieces and a rest. ``tokenizer_path`` names a
    vocabulary that every executor can open. Returns a row for each piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``token_ids`` (little-endian, null
    unless ``with_ids``), ``sequence_id`` and ``offset``. A null or empty text is its end
    token; repeated rows are packed one by one; no rows give no rows.
    """
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_cut_pieces(tokenizer_path, capacity, with_ids), PIECES), "pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = Plan(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("part")
    bases = by_part.select("part", "length", (F.sum("n").over(earlier) - F.col("n")).alias("base"))
    ranked = pieces.join(bases, ["part", "length"]).withColumn("nth", F.col("nth") + F.col("base"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.place(batch["length"].to_numpy(), batch["nth"].to_numpy())
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(sequence), pa.array(offset)],
                                             [*columns, "sequence_id", "offset"])

    return ranked.select(*columns, "nth").mapInArrow(place, PIECES.split(", part")[0] + ", sequence_id long, offset long")
