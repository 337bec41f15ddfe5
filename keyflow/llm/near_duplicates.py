"""Near-duplicate documents by min-max hashing of their five-word shingles.

Under each permutation a set's smallest and largest value both enter its signature,
so half as many permutations are needed for as many values. Documents that agree on
all values of a band are compared: first their signatures, which only leaves groups
that may be linked, then their whole shingle sets, which decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.arrays import flat_texts, mixed, slices, windows, word_hashes
from keyflow.llm.components import components
from keyflow.llm.storage import stored

SHINGLE_WORDS = 5
PERMUTATIONS, BAND_VALUES = 40, 4
FACTORS = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
#: Signatures that agree in fewer values than this share can't belong to linked sets:
#: at a similarity of 0.85 it lies six standard deviations below what 80 values show.
POSSIBLE = 0.6
GROUP_ROWS = 2048


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The different shingles of each text as sorted hashes. ASCII capitals count as
    small letters; a text with fewer words than ``size`` is one shingle, without words none."""
    data, bounds = flat_texts(column)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    words, of_text = word_hashes(data, bounds)
    shingles = windows(words, size)
    sets = []
    for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
        sets.append(np.unique(shingles[a:b - size + 1]) if b - a >= size else windows(words[a:b], b - a) if b > a
                    else np.zeros(0, np.uint64))
    return sets


SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        sets = shingle_sets(part["text"])
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        values = np.zeros((len(sets), 2 * PERMUTATIONS), np.uint64)
        sums = np.zeros((2, len(sets)), np.uint64)
        if len(full):
            flat = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[full]
            for k, factor in enumerate(FACTORS):
                hashed = flat * factor
                values[full, 2 * k] = np.minimum.reduceat(hashed, starts)
                values[full, 2 * k + 1] = np.maximum.reduceat(hashed, starts)
            for k in (0, 1):
                sums[k, full] = np.add.reduceat(mixed(flat + np.uint64(k + 1)), starts)
        # A band takes its values from different permutations.
        order = np.arange(2 * PERMUTATIONS).reshape(PERMUTATIONS, 2).T.ravel()
        bands = [windows(row, BAND_VALUES)[::BAND_VALUES] + np.arange(len(row) // BAND_VALUES, dtype=np.uint64)
                 for row in values[:, order]]
        short = mixed(values).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"].cast(pa.int64()), pa.array(sizes.astype(np.int64)), pa.array(sums[0].view(np.int64)),
             pa.array(sums[1].view(np.int64)), pa.array([x.tobytes() for x in short], pa.binary()),
             pa.array([b.view(np.int64) for b in bands], pa.list_(pa.int64()))],
            [x.split()[0] for x in SKETCH.split(", ")])


def _set_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        sets = pa.array([s.tobytes() for s in shingle_sets(part["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([part["root"], part["doc_id"], sets], ["group", "id", "data"])


def _similar_signatures(data: list[bytes]) -> Callable[[int], np.ndarray]:
    values = np.frombuffer(b"".join(data), np.uint16).reshape(len(data), -1)
    return lambda i: (values == values[i]).mean(1) >= POSSIBLE


def _similar_sets(percent: int) -> Callable[[list[bytes]], Callable[[int], np.ndarray]]:
    def prepare(data: list[bytes]) -> Callable[[int], np.ndarray]:
        sizes = np.array([len(x) // 8 for x in data])
        ends = np.cumsum(sizes)
        shingles, codes = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)
        marked = np.zeros(len(shingles), np.int64)

        def near(i: int) -> np.ndarray:
            own = codes[ends[i] - sizes[i]:ends[i]]
            marked[own] = 1
            shared = np.add.reduceat(marked[codes], ends - sizes)
            marked[own] = 0
            return 100 * shared >= percent * (sizes + sizes[i] - shared)
        return near
    return prepare


def _linked(prepare: Callable) -> Callable:
    """Spanning edges of the links within each row's group; a document that is reached
    is compared once with those not reached yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges: list[tuple[int, int]] = []
            for members in batch["members"]:
                rows = sorted({m["id"]: m["data"] for m in members.as_py()}.items())
                ids, near = [i for i, _ in rows], prepare([d for _, d in rows])
                left = np.ones(len(ids), bool)
                for root in range(len(ids)):
                    reached = [root] if left[root] else []
                    left[root] = False
                    while reached and left.any():
                        new = np.flatnonzero(near(reached.pop()) & left)
                        left[new] = False
                        reached += new.tolist()
                        edges += [(ids[root], ids[n]) for n in new.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def _links(rows: DataFrame, similar: Callable, most: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect what is ``similar`` within each ``group`` of
    ``rows`` (``group``, ``id``, ``data``).

    A group of over ``most`` rows is dealt into blocks; each two blocks are compared in
    a task of their own, so no task gets more than two blocks.
    """
    counts = rows.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / most).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    other: Callable[[Column], Column] = lambda y: F.struct(F.least(own, y).alias("x"), F.greatest(own, y).alias("y"))
    dealt = rows.join(counts, "group").withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0), blocks - 1), other)))
    groups = dealt.groupBy("group", "pair").agg(F.collect_list(F.struct("id", "data")).alias("members"))
    return groups.select("members").where(F.size("members") > 1).mapInArrow(_linked(similar), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Link documents whose shingle sets share ``percent`` of their union or more.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links) and ``kept`` (it is the document's own).
    A null or empty text has no shingles and no links. Equal sets are compared once.
    Rows that share a ``doc_id`` are one document; a row without one stands alone, with a
    null component, and is kept.
    """
    sketches = stored(docs.select("doc_id", "text").mapInArrow(_sketch, SKETCH), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    firsts = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
              .agg(F.min(F.struct("doc_id", "signature", "bands")).alias("first")))
    classes = stored(firsts.select(*same, "first.*").withColumnRenamed("doc_id", "class_id"), "classes")

    banded = classes.select(F.explode("bands").alias("group"), F.col("class_id").alias("id"))
    shared = banded.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group")
    rows = banded.join(shared, "group").join(classes.select(F.col("class_id").alias("id"), F.col("signature").alias("data")), "id")
    possible = components(_links(rows, _similar_signatures, group_rows))

    members = possible.union(possible.select("root", "root")).distinct()
    texts = docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("node")).select("root", "doc_id", "text")
    sets = stored(texts.mapInArrow(_set_bytes, "group long, id long, data binary"), "sets")
    found = components(_links(sets, _similar_sets(percent), group_rows))

    of_class = (classes.join(found, F.col("class_id") == F.col("node"), "left")
                .select(*same, F.coalesce("root", "class_id").alias("of_class")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("of_class", "doc_id"))
    return (sketches.join(of_class, same, "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
