"""Quality rules: repetition and length checks, then bands of n-gram perplexity.

Spark counts the 4-grams of characters of all different texts and makes a modified
Kneser-Ney model of them: a table that grows with the corpus and stays in the shared
folder. Documents are packed into blocks; a block gets the part of the table that its
own texts need. A text is kept if its mean surprise lies inside the band of its
language; the bands are fences around the quartiles of the language's different texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.arrays import flat_texts, mixed, slices, sums, windows
from keyflow.llm.storage import stored

ORDER = 4
#: The arrays of a part take about 50 times its text.
TEXT_PART = 1 << 20
#: Characters that Unicode assigns, about: each is possible, seen or not.
CHARACTERS = 150_000
BLOCK_BYTES = 16 << 20
MICRO = 1_000_000
#: Quartiles that lie closer together, as those of one text or of near copies do, say
#: nothing about other texts: a band is made as if they were this far apart.
LEAST_SPREAD = 0.03
WHITE = np.isin(np.arange(256), [*range(9, 14), 32])
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def _characters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of each character as one number, and the bounds of each text in them."""
    first = np.concatenate([(data & 0xC0) != 0x80, [True]])
    first[bounds] = True
    starts = np.flatnonzero(first)
    sizes, starts = np.diff(starts), starts[:-1]
    values = data[starts].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(sizes > k)
        values[more] = values[more] << np.uint32(8) | data[starts[more] + k]
    return values, np.searchsorted(starts, bounds)


def _grams(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the n-gram that starts at each character, and whether it lies within one text."""
    hashes = windows(mixed(values.astype(np.uint64) + np.uint64(1)), ORDER).view(np.int64)
    inside = np.ones(len(values) + ORDER, bool)
    for k in range(1, ORDER):
        inside[np.maximum(bounds[1:] - k, bounds[:-1])[bounds[1:] > bounds[:-1]]] = False
    return hashes, inside[:len(hashes)]


PLACES = [f"c{k}" for k in range(1, ORDER + 1)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, most=TEXT_PART):
        values, bounds = _characters(*flat_texts(part["text"]))
        hashes, inside = _grams(values, bounds)
        places = np.flatnonzero(inside)
        found, at, counts = np.unique(hashes[places], return_index=True, return_counts=True)
        characters = [pa.array(values[places[at] + k].view(np.int32)) for k in range(ORDER)]
        yield pa.RecordBatch.from_arrays([pa.array(found), *characters, pa.array(counts.astype(np.int64))], ["gram", *PLACES, "n"])


def _discount(counts: DataFrame) -> Callable[[Column], Column]:
    """What one, two, and three or more sightings give to n-grams not seen."""
    seen = [max(1, x or 0) for x in counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()]
    share = seen[0] / (seen[0] + 2 * seen[1])
    off = [min(max(k - (k + 1) * share * seen[k] / seen[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
    return lambda n: F.when(n <= 0, 0.0).when(n == 1, off[0]).when(n == 2, off[1]).otherwise(off[2])


def kneser_ney(grams: DataFrame, places: list[str], characters: int = CHARACTERS) -> DataFrame:
    """Modified Kneser-Ney over the counts ``n`` of n-grams, one column of ``places`` per character.

    A shorter n-gram counts once for each character seen before it. Adds ``chance``, the
    probability of the last character after the others, and ``others``, the same
    without one sighting of the n-gram: a text is no evidence for itself.
    """
    after, before = places[1:], places[:-1]
    off = _discount(grams)
    n, total, left = F.col("n"), F.col("total"), F.col("left")
    totals = grams.groupBy(*before).agg(F.sum("n").alias("total"), F.sum(off(n)).alias("left"))
    if after:
        shorter = kneser_ney(stored(grams.groupBy(*after).agg(F.count("*").alias("n")), "grams"), after, characters)
        shorter = shorter.select(*after, F.col("chance").alias("low"), F.col("others").alias("low_others"))
        rows = grams.join(totals, before).join(shorter, after)
    else:
        rows = grams.crossJoin(totals).withColumns({"low": F.lit(1 / characters), "low_others": F.lit(1 / characters)})
    low = F.when(n == 1, F.col("low_others")).otherwise(F.col("low"))
    others = ((n - 1 - off(n - 1)) + (left - off(n) + off(n - 1)) * low) / (total - 1)
    return rows.select(*grams.columns, ((n - off(n) + left * F.col("low")) / total).alias("chance"),
                       F.when(total > 1, others).otherwise(low).alias("others"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents, compressed as a whole, each named by a hash of its content."""
    for part in slices(batches, most=BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for rows in slices([part], most=TEXT_PART):
                writer.write_batch(rows)
        packed = sink.getvalue().to_pybytes()
        name = int.from_bytes(hashlib.blake2b(packed, digest_size=8).digest(), "little", signed=True)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([packed], pa.binary())], ["block", "docs"])


def _unpacked(column: pa.ChunkedArray | pa.Array) -> Iterator[pa.RecordBatch]:
    """The documents of packed blocks, about a megabyte of text at a time."""
    for packed in column:
        yield from pa.ipc.open_stream(packed.as_buffer())


def _block_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different n-grams of each block."""
    for batch in batches:
        for k, block in enumerate(batch["block"].to_pylist()):
            found = np.zeros(0, np.int64)
            for part in _unpacked(batch["docs"].slice(k, 1)):
                hashes, inside = _grams(*_characters(*flat_texts(part["text"])))
                found = np.union1d(found, hashes[inside])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block)), pa.array(found)], ["block", "gram"])


def _repeat_words(words: list[bytes]) -> int:
    """Words covered by a 3-word window that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    repeated = np.array([counts[w] > 1 for w in windows])
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(windows)] |= repeated
    return int(covered.sum())


SCORES = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, surprise double, text_hash long")


def _score(blocks: pa.Table, costs: pa.Table) -> pa.Table:
    """The scores of a block's documents, given what each of its n-grams costs."""
    grams, cost = costs["gram"].to_numpy(), costs["cost"].to_numpy()
    order = np.argsort(grams)
    grams, cost = grams[order], cost[order]
    done = []
    for part in _unpacked(blocks["docs"]):
        data, bounds = flat_texts(part["text"])
        values, ends = _characters(data, bounds)
        hashes, inside = _grams(values, ends)
        each = np.zeros(len(values), np.int64)
        places = np.flatnonzero(inside)
        each[places] = cost[np.searchsorted(grams, hashes[places])]
        n_grams = np.maximum(np.diff(ends) - ORDER + 1, 0)
        surprise = sums(each, ends) / np.maximum(n_grams, 1) / MICRO
        white = WHITE[data]
        chars = sums(~white & ((data & 0xC0) != 0x80), bounds)
        raw, n_words, dup, repeat = data.tobytes(), [], [], []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            text = raw[a:b]
            words = text.split()
            lines = [x for x in text.split(b"\n") if x and not x.isspace()]
            n_words.append(len(words))
            dup.append(len(lines) - len(set(lines)))
            repeat.append(_repeat_words(words))
        done.append(pa.RecordBatch.from_arrays(
            [part["doc_id"].cast(pa.int64()), part["lang"].cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(chars),
             pa.array(sums(SYMBOLS[data], bounds)), pa.array(dup, pa.int64()), pa.array(repeat, pa.int64()),
             pa.array(surprise, mask=n_grams == 0), part["text_hash"]],
            [x.split()[0] for x in SCORES.split(", ")]))
    return pa.Table.from_batches(done, None if done else EMPTY)


EMPTY = pa.schema([(x.split()[0], {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[x.split()[1]])
                   for x in SCORES.split(", ")])


def _scores(docs: DataFrame) -> DataFrame:
    # One document of each different text, found by hash, so that no text moves.
    first = docs.groupBy(F.xxhash64("text")).agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    texts = docs.select("doc_id", "text").join(first, "doc_id", "left_semi").select("text")
    counts = (texts.mapInArrow(_count_grams, f"gram long, {' int, '.join(PLACES)} int, n long")
              .groupBy("gram", *PLACES).agg(F.sum("n").alias("n")))
    model = kneser_ney(stored(counts, "grams"), PLACES)
    costs = model.select("gram", F.round(-MICRO * F.log("others")).cast("long").alias("cost"))

    # The texts move once, packed; both uses of the blocks read the same shuffle.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (docs.select("doc_id", "text", "lang", F.xxhash64("text").alias("text_hash"))
              .mapInArrow(_packed, "block long, docs binary").repartition(parts, "block"))
    needed = blocks.mapInArrow(_block_grams, "block long, gram long").distinct()
    priced = needed.join(costs, "gram").select("block", "gram", "cost")
    return blocks.groupBy("block").cogroup(priced.groupBy("block")).applyInArrow(_score, SCORES)


def quality_rules(docs: DataFrame, least_words: int = 50, most_repeated: int = 50, fence: float = 3.0,
                  settled_words: int = 50) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id``, ``text``, ``lang``).

    Returns the counts of words, word characters, symbols, repeated lines and words in
    repeated 3-word windows; ``surprise`` (log of the perplexity, null under four
    characters) with the language's ``low`` and ``high``; ``base_failed`` (fewer than
    ``least_words`` words, or over ``most_repeated`` percent repeated) and ``kept``. A
    band reaches ``fence`` interquartile ranges beyond the quartiles of the language's
    different texts that pass the base rules, however often each occurs; it is wider for short texts, whose mean varies more,
    by a factor of sqrt(1 + ``settled_words`` / words). A null text is empty; a null language is one of its
    own; repeated rows each get a row.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    scores = stored(_scores(docs).withColumn("base_failed", failed), "perplexity")
    # Steps of 0.001 bound what the percentiles hold; rounding outwards keeps the quartiles inside.
    steps = F.col("surprise") * 1000
    low = F.percentile(F.floor(steps), F.lit(0.25)) / 1000
    high = F.percentile(F.ceil(steps), F.lit(0.75)) / 1000
    texts = scores.where("not base_failed").select(F.col("lang").alias("of"), "text_hash", "surprise").distinct()
    bands = texts.groupBy("of").agg(low.alias("q1"), high.alias("q3"))
    spread = F.greatest(F.col("q3") - F.col("q1"), F.lit(LEAST_SPREAD))
    reach = fence * spread * F.sqrt(1 + settled_words / F.greatest("n_words", F.lit(1)))
    return (scores.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
            .withColumns({"low": F.col("q1") - reach, "high": F.col("q3") + reach}).drop("of", "q1", "q3", "text_hash")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(False))))
