"""Which hashed parts of documents also stand in other documents.

Only a part's hash and a document's id are moved. Documents that are read by the same
task settle what they share among themselves first, so a part that a third of all
documents hold is sent once per task and not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.arrays import slices

TASK_PARTS = 2_000_000
PLACE_BITS = 27


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbours the place of the smallest hash, the first of equals.

    The choice depends on their content alone, so equal passages choose equal places.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    low = np.minimum(low[:n], low[width - span:width - span + n])
    return (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)


Hasher = Callable[[pa.RecordBatch], list[np.ndarray]]


def _settled(parts: list[np.ndarray], owners: list[int], earlier: bool) -> pa.RecordBatch:
    """Rows of one task: the first document of each hash under the hash itself, others
    under keys of their own, since they need no answer from elsewhere."""
    hashes = np.concatenate(parts)
    ids = np.repeat(np.array(owners, np.int64), [len(p) for p in parts])
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    later = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    group = np.cumsum(~later) - 1
    lowest = ids[~later][group]
    again = ids != lowest
    shared = np.zeros(group[-1] + 1, bool)
    shared[group[again]] = True
    sure = again if earlier else shared[group]
    keys = np.where(again, hashes ^ ids.view(np.uint64), hashes).view(np.int64)
    # In the order of the documents neighbouring rows are alike and pack well.
    rows = np.argsort(ids, kind="stable")
    return pa.RecordBatch.from_arrays([pa.array(x[rows]) for x in (keys, ids, again, sure)], ["key", "doc_id", "again", "sure"])


def recurring(docs: DataFrame, hasher: Hasher, earlier: bool) -> DataFrame:
    """The hashes of each document that another document has too, or with ``earlier``
    only those that a document with a smaller ``doc_id`` has.

    ``hasher`` gives the different hashes of each row of a batch. Returns ``doc_id`` and
    ``hashes``; documents without such hashes, or without an id, are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        owners: list[int] = []
        size = 0
        for batch in slices(batches):
            for owner, found in zip(batch["doc_id"].to_pylist(), hasher(batch)):
                if len(found):
                    parts.append(found)
                    owners.append(owner)
                    size += len(found)
            if size > TASK_PARTS:
                yield _settled(parts, owners, earlier)
                parts, owners, size = [], [], 0
        if parts:
            yield _settled(parts, owners, earlier)

    rows = docs.where("doc_id is not null").mapInArrow(run, "key long, doc_id long, again boolean, sure boolean")
    alike = Window.partitionBy("key")
    elsewhere = F.min("doc_id").over(alike) < (F.col("doc_id") if earlier else F.max("doc_id").over(alike))
    return (rows.withColumn("elsewhere", elsewhere).where("sure or elsewhere")
            .select("doc_id", F.when(F.col("again"), F.col("key").bitwiseXOR(F.col("doc_id"))).otherwise(F.col("key")).alias("hash"))
            .groupBy("doc_id").agg(F.collect_set("hash").alias("hashes")))
