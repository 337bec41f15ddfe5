"""Byte-level BPE by replaying the merges over all words of a part of the corpus.

Texts are split into words; the different words of a part form one long array of
tokens. An inverted index leads from each mergeable pair, named by the rank of its
merge, to the places where it stands. The merges are then applied in rank order,
each to all its places at once, and only the pairs beside a merged token change.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from keyflow.llm.arrays import slices

# The split pattern of the vocabulary, with white space as Unicode defines it.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
                      r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
# A space inside a longer run of white space, where a text must not be cut.
INNER_SPACE = regex.compile(r"\p{White_Space} (?:\p{White_Space}|\Z)")
NO_MERGE = np.iinfo(np.int32).max
PART_BYTES = 8 << 20


class Vocabulary:
    """Tokens by rank, and the rank of the token that two neighbours merge into."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = dict(zip(ranks.values(), ranks))
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = {(ranks[t[:i]] << 32 | ranks[t[i:]]): rank for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int32)

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged[at], NO_MERGE)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _every_other(places: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of places that overlap their successor, as in a run of one token, the 1st, 3rd, ..."""
    starts = np.concatenate([[True], following[:-1] != places[1:]])
    if starts.all():
        return places
    at = np.arange(len(places))
    return places[(at - np.maximum.accumulate(np.where(starts, at, 0))) % 2 == 0]


def replay_merges(words: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words, one after the other, and each word's bounds in them.

    In a vocabulary made by BPE training a merge only creates pairs of later ranks,
    so applying each rank once to the whole corpus equals encoding word by word.
    """
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
    tokens = vocab.single[np.frombuffer(b"".join(words), np.uint8)]
    places = np.arange(len(tokens), dtype=np.int32)
    after, before = places + 1, places - 1
    after[bounds[1:] - 1] = -1
    before[bounds[:-1]] = -1
    rank = np.full(len(tokens), NO_MERGE, np.int32)
    kept = np.ones(len(tokens), bool)
    index: dict[int, list[np.ndarray]] = defaultdict(list)
    due: list[int] = []

    def enter(at: np.ndarray) -> None:
        """Look up the pairs that start at ``at`` and file them under their ranks."""
        at = at[after[at] >= 0]
        rank[at] = found = vocab.merge_rank(tokens[at], tokens[after[at]])
        at, found = at[found != NO_MERGE], found[found != NO_MERGE]
        order = np.argsort(found, kind="stable")
        at, found = at[order], found[order]
        cuts = np.flatnonzero(np.diff(found)) + 1
        for r, part in zip(found[np.concatenate([[0], cuts])].tolist() if len(found) else [], np.split(at, cuts)):
            if r not in index:
                heapq.heappush(due, r)
            index[r].append(part)

    enter(places)
    while due:
        merge = heapq.heappop(due)
        at = np.concatenate(index.pop(merge))
        at = np.sort(at[rank[at] == merge])
        if not len(at):
            continue
        at = _every_other(at, after[at])
        gone = after[at]
        tokens[at], kept[gone], rank[gone], rank[at] = merge, False, NO_MERGE, NO_MERGE
        after[at] = after[gone]
        inner = at[after[at] >= 0]
        before[after[inner]] = inner
        left = before[at]
        left = left[left >= 0]
        enter(np.concatenate([at, left[tokens[left] != merge]]))
    ends = np.concatenate([[0], np.cumsum(kept)])
    return tokens[kept], ends[bounds]


class _Chunks(dict):
    """Numbers the different chunks of text in the order in which they first come."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number


def _cut(text: str) -> list[str]:
    """Cut before each space where a word of ``WORDS`` starts anyway; most chunks recur."""
    if INNER_SPACE.search(text):
        return WORDS.findall(text)
    return text.replace(" ", "\0 ").split("\0") if "\0" not in text else WORDS.findall(text)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray], _Chunks]]:
    """Ids, texts as numbers of chunks, and the chunks, of about ``PART_BYTES`` of text."""
    ids, texts, chunks, size = [], [], _Chunks(), 0
    for part in slices(batches):
        for key, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
            found = _cut(text or "")
            ids.append(key)
            texts.append(np.fromiter(map(chunks.__getitem__, found), np.int32, len(found)))
            size += len(text or "")
        if size >= PART_BYTES:
            yield ids, texts, chunks
            ids, texts, chunks, size = [], [], _Chunks(), 0
    if ids:
        yield ids, texts, chunks


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, chunks in _parts(batches):
            words = [WORDS.findall(chunk) for chunk in chunks]
            tokens, bounds = replay_merges([w.encode() for found in words for w in found], vocabulary(path))
            bounds = bounds[np.concatenate([[0], np.cumsum([len(found) for found in words], dtype=np.int64)])]
            tokens, lengths = tokens.astype("<u4"), np.diff(bounds)
            for first in range(0, len(ids), 500):
                packed, counts = [], []
                for text in texts[first:first + 500]:
                    n = lengths[text]
                    shift = np.repeat(bounds[text] - (np.cumsum(n) - n), n)
                    packed.append(tokens[shift + np.arange(len(shift))].tobytes())
                    counts.append(len(shift))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first:first + 500], pa.int64()), pa.array(counts, pa.int64()), pa.array(packed, pa.binary())],
                    ["doc_id", "n_tokens", "token_ids"])
    return run


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) without special tokens.

    ``ranks_path`` names a file of ranks (base64 token, space, rank) that every
    executor can open. Returns ``doc_id``, ``n_tokens`` and ``token_ids``, little-endian
    unsigned 32-bit numbers. A null or empty text has no tokens; repeated rows each
    get a row.
    """
    return docs.select("doc_id", "text").mapInArrow(_encode(ranks_path), "doc_id long, n_tokens long, token_ids binary")


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary(path).tokens.__getitem__
        for part in slices(batches, "token_ids"):
            texts = [b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())) for x in part["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])
    return run


DECODED = "doc_id long, n_tokens long, token_ids binary, decoded binary"


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``token_ids`` of each row of ``encode`` stand for."""
    return encoded.select("doc_id", "n_tokens", "token_ids").mapInArrow(_decode(ranks_path), DECODED)


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``decode`` of ``encode`` in one pass, with one vocabulary in each task's memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode(ranks_path)(_encode(ranks_path)(batches))

    return docs.select("doc_id", "text").mapInArrow(run, DECODED)
