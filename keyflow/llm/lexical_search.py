"""Ranked lexical search: the best documents for each of a set of stated texts.

Only the terms of the stated texts ("items") can score, so a document is reduced to its
counts of these terms. Documents with the same counts and the same length measure have the
same score for every item: they form a class that is scored once. The winners are then
expanded to their documents, smaller ids first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.arrays import slices
from keyflow.llm.storage import stored

TEXT_PART = 4 << 20
#: Different terms of the items that are searched together; more items make more blocks.
BLOCK_TERMS = 200_000
SCORE_CELLS = 2 << 20
#: Digits, letters and all bytes beyond ASCII belong to terms; A-Z are lower-cased.
TERM_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                   for b in range(256))


def _terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text, in lists that bound the memory a very long text takes."""
    at, text = 0, text or b""
    while at < len(text):
        end = at + TEXT_PART
        while end < len(text) and TERM_BYTES[text[end]] != 0x20:
            end += 1
        yield text[at:end].translate(TERM_BYTES).split()
        at = end


def item_terms(items: DataFrame) -> DataFrame:
    """Each item's different terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for key, text in zip(part["item_id"].to_pylist(), part["text"].cast(pa.binary()).to_pylist()):
                found = sorted({term for terms in _terms(text) for term in terms})
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(found), pa.int64()), pa.array(found, pa.binary())],
                                                 ["item_id", "term"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, term binary").distinct()


def _bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and its counts of the numbered ones: pairs of
    32-bit numbers, term and count, by term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, bags = [], []
            for text in part["text"].cast(pa.binary()).to_pylist():
                counts: Counter = Counter()
                for terms in _terms(text):
                    counts.update(map(numbers.get, terms))
                sizes.append(counts.total())
                counts.pop(None, None)
                bags.append(np.array(sorted(counts.items()), "<u4").tobytes())
            yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())],
                                             ["doc_id", "n_terms", "bag"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_terms long, bag binary")


def _document_counts(bags: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each numbered term stands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch["bag"].to_pylist()), "<u4")
            total += np.bincount(pairs[::2], minlength=n_terms)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "df"])

    found = bags.select("bag").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    total = np.zeros(n_terms, np.int64)
    total[found["term"].to_numpy(np.int64)] = found["df"].to_numpy(np.int64)
    return total


def _best_classes(classes: DataFrame, ids: list[int], wanted: list[np.ndarray], weights: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best classes for each item in every partition of ``classes``.

    Scores are sums of whole numbers far below 2 ** 53.
    """
    rows = max(1, SCORE_CELLS // max(len(weights), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per item the best so far: score, smallest document and hash of the class.
        best = [np.zeros((3, 0), np.int64) for _ in ids]
        least = np.zeros(len(ids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                bags = part["bag"].to_pylist()
                pairs = np.frombuffer(b"".join(bags), "<u4").astype(np.int64)
                term, tf = pairs[::2], pairs[1::2]
                row = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
                m = part["m"].to_numpy()[row]
                gains = np.zeros((len(weights), len(bags)), np.int64)
                gains[term, row] = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))
                first, mark = part["first_id"].to_numpy(), part["bag_hash"].to_numpy()
                for i, terms in enumerate(wanted):
                    scores = gains[terms].sum(0)
                    good = np.flatnonzero(scores >= max(least[i], 1))
                    if len(good):
                        found = np.concatenate([best[i], [scores[good], first[good], mark[good]]], 1)
                        best[i] = found[:, np.lexsort((found[2], found[1], -found[0]))[:k]]
                        least[i] = best[i][0, -1] if best[i].shape[1] == k else 0
        owners = np.repeat(np.array(ids, np.int64), [b.shape[1] for b in best])
        columns = np.concatenate([np.zeros((3, 0), np.int64), *best], 1)
        yield pa.RecordBatch.from_arrays([pa.array(owners), *map(pa.array, columns)], ["item_id", "score", "first_id", "bag_hash"])

    return classes.select("bag", "m", "first_id", "bag_hash").mapInArrow(run, "item_id long, score long, first_id long, bag_hash long")


def _search(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    found = terms.orderBy("term", "item_id").toPandas()
    numbers: dict[bytes, int] = {}
    for term in found["term"]:
        numbers.setdefault(bytes(term), len(numbers))
    number = found["term"].map(lambda t: numbers[bytes(t)]).to_numpy(np.int64)
    ids, owner = np.unique(found["item_id"].to_numpy(np.int64), return_inverse=True)
    wanted = [number[owner == i] for i in range(len(ids))]

    bags = stored(_bags(docs, numbers), "term-counts")
    n_docs, n_all = bags.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    df = _document_counts(bags, len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)

    m = F.expr(f"10 + (90 * cast(n_terms as decimal(15)) * {n_docs}) div {max(n_all or 0, 1)}")
    scored = bags.where(F.length("bag") > 0).select("doc_id", "bag", m.alias("m"))
    # The hash deals the documents; the window compares the counts themselves. Of a class
    # only its k smallest ids can be among the best, and each task keeps no more of them.
    same = Window.partitionBy("bag_hash", "bag", "m").orderBy("doc_id")
    members = (scored.withColumn("bag_hash", F.xxhash64("bag", "m")).withColumn("place", F.row_number().over(same))
               .where(F.col("place") <= k).withColumn("first_id", F.min("doc_id").over(same)))
    members = stored(members, "term-classes")
    best = _best_classes(members.where("place = 1"), ids.tolist(), wanted, weights, k)
    ahead = Window.partitionBy("item_id").orderBy(F.desc("score"), "first_id", "bag_hash")
    best = best.withColumn("at", F.row_number().over(ahead)).where(F.col("at") <= k).drop("at")
    each = best.join(members.select("doc_id", "first_id", "bag_hash"), ["first_id", "bag_hash"])
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return each.select("item_id", place.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` highest-scoring documents of ``docs`` (``doc_id``, ``text``) for each of ``items``
    (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term is a run of ASCII letters and digits and of characters beyond ASCII; A-Z count
    as a-z. Scores grow with a term's rarity and its share of the document, in whole
    numbers; equal ones rank by ``doc_id``. Documents without a term of the item have no
    score and no rank. Null texts have no terms; items of one id are one item with the terms of
    all; repeated documents rank one after the other.

    Items are searched in blocks of about ``block_terms`` pairs of item and term, which bounds
    what every task holds; each block reads the documents once.
    """
    terms = stored(item_terms(items), "item-terms")
    blocks = terms.count() // block_terms + 1
    of = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search(docs, terms.where(of == b), k) for b in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
