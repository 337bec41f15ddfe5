"""Token counts of texts under a byte-level BPE vocabulary, without the tokens.

Texts are cut into words as the vocabulary's library does. The words not met before are
held as one ragged array of symbols, and each pass merges the lowest-ranked pair of every
word at once; the symbols that survive are counted. A word of any length is cut into
overlapping pieces first, so that the number of passes stays small.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.arrays import slices

WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
                      r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
#: A space inside a run of white space doesn't start a word of its own.
INNER_SPACE = regex.compile(r"\p{White_Space} (?:\p{White_Space}|\Z)")
#: A space where a text can be cut without changing its words.
SAFE_SPACE = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
NO_MERGE = np.iinfo(np.int32).max
TEXT_PART = 1 << 20
PIECE = 1024
OVERLAP = 256
KNOWN_CHUNKS = 600_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Merges:
    """The merges of a vocabulary file: for each pair of symbols its rank and what it becomes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        self.single = np.zeros(256, np.int32)
        for symbol, byte in byte_symbols().items():
            self.single[byte] = ids[symbol]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.made = np.array([ids[a + b] for a, b in merges], np.int32)
        marks = [regex.escape(t["content"]) for t in content["added_tokens"]]
        self.marks = regex.compile("|".join(sorted(marks, key=len, reverse=True))) if marks else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_MERGE)


def merged(data: np.ndarray, bounds: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The surviving symbols of the words of ``data``, the byte at which each starts, and its word.

    ``bounds`` are the bounds of the words. The symbols of a word come in order, but words
    that need fewer merges come first.
    """
    symbols, start = merges.single[data], np.arange(len(data), dtype=np.int32)
    word = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    rank = np.full(len(symbols), NO_MERGE, np.int32)
    inner = np.flatnonzero(word[1:] == word[:-1])
    rank[inner] = merges.rank(symbols[inner], symbols[inner + 1])
    done = [(symbols[:0], start[:0], word[:0])]
    while len(symbols):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
        settled = lowest == NO_MERGE
        done.append((symbols[settled], start[settled], word[settled]))
        # In a run of one symbol the pairs overlap; every other one is merged, from the left.
        at = np.flatnonzero((rank == lowest) & ~settled)
        steps = np.arange(len(at))
        begins = np.concatenate([[True], np.diff(at) != 1])[:len(at)]
        at = at[(steps - np.maximum.accumulate(np.where(begins, steps, 0))) % 2 == 0]
        symbols[at] = merges.made[rank[at]]
        changed = np.zeros(len(symbols), bool)
        changed[at] = True
        keep = ~settled
        keep[at + 1] = False
        symbols, start, word, rank, changed = symbols[keep], start[keep], word[keep], rank[keep], changed[keep]
        changed[:-1] |= changed[1:]
        changed = np.flatnonzero(changed)
        rank[changed] = NO_MERGE
        changed = changed[changed < len(word) - 1]
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed] = merges.rank(symbols[changed], symbols[changed + 1])
    return tuple(np.concatenate(x) for x in zip(*done))


def _long_count(word: np.ndarray, merges: Merges, piece: int = PIECE) -> int:
    """The symbols of a long word, from overlapping pieces of it.

    A row of symbols is what BPE makes of its bytes exactly if that holds for each two
    neighbours. So two pieces can be joined at any symbol that both have in the same place.
    """
    cuts = np.arange(0, max(len(word) - OVERLAP, 1), piece)
    ends = np.minimum(cuts + piece + OVERLAP, len(word))
    sizes = ends - cuts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    data = word[np.arange(bounds[-1]) + np.repeat(cuts - bounds[:-1], sizes)]
    symbols, start, owner = merged(data, bounds, merges)
    order = np.argsort(start)
    # Place in the word and symbol in one number.
    place = start[order] + (cuts - bounds[:-1])[owner[order]]
    tokens = place << 32 | symbols[order]
    edges = np.searchsorted(owner[order], np.arange(len(cuts) + 1))
    count, begin = 0, 0
    for k in range(len(cuts) - 1):
        a, b, c = edges[k:k + 3]
        _, at, after = np.intersect1d(tokens[a:b], tokens[b:c], assume_unique=True, return_indices=True)
        shared = np.flatnonzero(at >= begin)
        if not len(shared):
            return _long_count(word, merges, 4 * piece)
        count += int(at[shared[0]]) - begin
        begin = int(after[shared[0]])
    return count + int(edges[-1] - edges[-2]) - begin


def _word_counts(found: list[str], merges: Merges) -> np.ndarray:
    """The number of symbols of each word."""
    data = np.frombuffer("".join(found).encode("utf-8", "replace"), np.uint8)
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    bounds = characters[np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])]
    sizes = np.diff(bounds)
    long = np.flatnonzero(sizes > PIECE + OVERLAP)
    if not len(long):
        return np.bincount(merged(data, bounds, merges)[2], minlength=len(found))
    short = np.flatnonzero(sizes <= PIECE + OVERLAP)
    counts = np.zeros(len(found), np.int64)
    inside = np.repeat(sizes <= PIECE + OVERLAP, sizes)
    counts[short] = np.bincount(merged(data[inside], np.concatenate([[0], np.cumsum(sizes[short])]), merges)[2], minlength=len(short))
    counts[long] = [_long_count(data[bounds[k]:bounds[k + 1]], merges) for k in long]
    return counts


class TokenCounter:
    """Counts tokens text by text; remembers the counts of what it met between two spaces."""

    def __init__(self, path: str):
        self.merges = Merges(path)
        #: What follows a space, up to the next one, with its tokens and those of the space.
        self.known: dict[str, int] = {"": 1}

    def _parts(self, text: str) -> Iterator[str]:
        """``text`` in parts of about a million characters, cut where no word is cut."""
        at = 0
        while len(text) - at > TEXT_PART:
            cut = SAFE_SPACE.search(text, at + TEXT_PART)
            if cut is None:
                break
            yield text[at:cut.start()]
            at = cut.start()
        yield text[at:] if at else text

    def _learn(self, chunks: list[str]) -> None:
        """Count the tokens of chunks that start with no white space, in one go."""
        found = WORDS.findall(" " + " ".join(chunks)) if chunks else []
        first = np.flatnonzero(np.fromiter((w[0] == " " for w in found), bool, len(found)))
        if len(first):
            self.known.update(zip(chunks, np.add.reduceat(_word_counts(found, self.merges), first).tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; the marks of special tokens count as one each."""
        if len(self.known) > KNOWN_CHUNKS:
            self.known = {"": 1}
        totals, owners, words, regular = [], [], [], []
        for k, text in enumerate(texts):
            pieces = self.merges.marks.split(text or "") if self.merges.marks else [text or ""]
            totals.append(len(pieces) - 1)
            for part in (part for piece in pieces for part in self._parts(piece)):
                head, *rest = [part] if INNER_SPACE.search(part) else part.split(" ")
                found = WORDS.findall(head)
                owners += [k] * len(found)
                words += found
                regular.append((k, rest))
        new = list(set().union(*(rest for _, rest in regular)).difference(self.known))
        self._learn([chunk for chunk in new if not chunk[0].isspace()])
        for chunk in new:
            if chunk[0].isspace():
                found = WORDS.findall(" " + chunk)
                self.known[chunk] = int(_word_counts(found, self.merges).sum())
        for k, n in zip(owners, _word_counts(words, self.merges).tolist()):
            totals[k] += n
        known = self.known.__getitem__
        for k, rest in regular:
            totals[k] += sum(map(known, rest))
        return totals


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Count the tokens of every whole text of ``docs`` (``doc_id``, ``text``).

    ``vocabulary_path`` names a byte-level BPE file (JSON with ``vocab`` and ``merges``)
    that every executor can open. Returns ``doc_id``, ``n_bytes`` and ``n_tokens``. Nothing is
    added at the ends; the mark of a special token inside a text is one token. A null or empty
    text has 0 bytes and tokens; repeated rows each get a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=TEXT_PART):
            counts = _counter(vocabulary_path).count(part["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), part["n_bytes"], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
