"""Remove passages of words that an earlier document already has.

Short phrases that recur are found first. For each part of the corpus they are
compiled into an Aho-Corasick automaton, through which its documents are streamed;
only windows of words around a located phrase are then compared between documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.arrays import flat_texts, slices, windows, word_hashes
from keyflow.llm.recurring import anchors, recurring
from keyflow.llm.storage import stored, stored_by

WINDOW_WORDS, PHRASE_WORDS = 13, 7
#: Phrases only narrow the search, so they make do with 48 bits, which pack better.
PHRASE_SHIFT = np.uint64(16)


def _texts_of_words(batch: pa.RecordBatch) -> list[np.ndarray]:
    hashes, bounds = word_hashes(*flat_texts(batch["text"]))
    return [hashes[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _chosen_phrases(window: int):
    """The phrases of which every window of ``window`` words holds one, chosen by content."""
    def hasher(batch: pa.RecordBatch) -> list[np.ndarray]:
        found = []
        for words in _texts_of_words(batch):
            phrases = windows(words, PHRASE_WORDS) >> PHRASE_SHIFT
            found.append(np.unique(phrases[np.unique(anchors(phrases, window - PHRASE_WORDS + 1))]))
        return found
    return hasher


def _windows_around_phrases(window: int):
    """The windows that hold a recurring phrase, located by an automaton of the batch's phrases."""
    def hasher(batch: pa.RecordBatch) -> list[np.ndarray]:
        hashed = _texts_of_words(batch)
        texts = [(t or "").encode().split() for t in batch["text"].to_pylist()]
        automaton = ahocorasick.Automaton()
        for words, own, wanted in zip(texts, hashed, batch["hashes"]):
            wanted = wanted.values.to_numpy().view(np.uint64)
            for i in np.flatnonzero(np.isin(windows(own, PHRASE_WORDS) >> PHRASE_SHIFT, wanted)).tolist():
                automaton.add_word(" " + b" ".join(words[i:i + PHRASE_WORDS]).decode("latin-1") + " ", True)
        automaton.make_automaton()
        found = []
        for words, own in zip(texts, hashed):
            # Latin-1 makes each byte a character, so lengths of words are places in the line.
            line = " " + b" ".join(words).decode("latin-1") + " "
            ends = np.cumsum([len(w) + 1 for w in words])
            last = np.searchsorted(ends, np.fromiter((end for end, _ in automaton.iter(line)), np.int64))
            here = np.zeros(len(words) + 1, np.int64)
            here[last - PHRASE_WORDS + 2] = 1
            total = np.cumsum(here)
            starts = np.arange(max(len(words) - window + 1, 0))
            holds = total[starts + window - PHRASE_WORDS + 1] > total[starts]
            found.append(np.unique(windows(own, window)[holds]))
        return found
    return hasher


RESULT = "doc_id long, n_words long, n_removed long, text string"


def _remove(window: int, carry: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, counts, removed = batch["text"].to_pylist(), [], []
            copies = batch["is_copy"].to_pylist()
            for i, (own, repeated) in enumerate(zip(_texts_of_words(batch), batch["hashes"])):
                gone = np.full(len(own), bool(copies[i]) and len(own) >= window)
                if gone.any():
                    texts[i] = ""
                elif repeated.is_valid:
                    starts = np.flatnonzero(np.isin(windows(own, window), repeated.values.to_numpy().view(np.uint64)))
                    for k in range(window):
                        gone[starts + k] = True
                    words = texts[i].encode().split()
                    texts[i] = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode()
                counts.append(len(own))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string()),
                 *map(batch.column, carry)], [*(x.split()[0] for x in RESULT.split(", ")), *carry])
    return run


def _copies(docs: DataFrame) -> DataFrame:
    """The ids of documents whose whole text an earlier one has."""
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("a"), F.crc32("text").alias("b"))
    firsts = texts.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # Read from files, so that the join may split a text that very many documents have.
    firsts = stored(firsts, "first-copies")
    return texts.join(firsts, ["a", "b"]).where("doc_id > first").select("doc_id", F.lit(True).alias("is_copy")).distinct()


def without_repeated_phrases(docs: DataFrame, window: int = WINDOW_WORDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove each word covered by ``window`` words that also stand in a document with a
    smaller ``doc_id``, as the texts are at first.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``: unchanged where nothing was removed, else the words left, joined by one
    space. The columns named in ``carry`` follow. Words are cut at ASCII white space. A null text stays null and has no words;
    rows that share a ``doc_id`` are one document; a row without one stays as it is.
    """
    docs = docs.select("doc_id", "text", *carry)
    phrases = recurring(docs.select("doc_id", "text"), _chosen_phrases(window), earlier=False)
    # Whole copies need no search, and texts that share nothing aren't moved again.
    marked = stored_by(docs.join(phrases.join(_copies(docs), "doc_id", "full"), "doc_id", "left"), "doc_id", "marked")
    open_ = F.col("hashes").isNotNull() & F.col("is_copy").isNull()
    suspects = marked.where(open_)
    repeated = recurring(suspects.select("doc_id", "text", "hashes"), _windows_around_phrases(window), earlier=True)
    settled = marked.where(~open_).withColumn("hashes", F.lit(None).cast("array<bigint>"))
    schema = ", ".join([RESULT, *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)])
    return (suspects.drop("hashes").join(repeated, "doc_id", "left").unionByName(settled)
            .mapInArrow(_remove(window, carry), schema))
