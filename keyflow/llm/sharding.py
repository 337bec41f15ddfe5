"""Shards whose rows follow the mixture of sources of the whole corpus.

Each source is shuffled by a seeded hash and ranked from 0; its rows then stand at
evenly spaced fractions (rank + shift) / (rows of the source). The shift, from 0 to 1, is a
seeded hash of the source, so that small sources don't all meet in the middle. Sorting all rows by
that fraction interleaves the sources in proportion, so any cut of the order has
the corpus's mixture, to within one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import stored

ROWS_PER_SLICE = 4096
SHIFTS = 1 << 20


def _ranked(df: DataFrame, keys: list[str], order: list[str], rank: str) -> DataFrame:
    """Add ``rank``, from 0, of each row within ``keys`` by (``slice``, ``order``).

    Only the rows of one slice are sorted together; the rows before a slice come
    from running sums of the slices' counts, so no key's rows meet in one task.
    """
    before = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("slice")
    starts = (df.groupBy(*keys, "slice").agg(F.count("*").alias("n"))
              .withColumn("start", F.sum("n").over(before) - F.col("n"))
              .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("slice").alias("_slice"), "start"))
    same: Column = F.col("slice") == F.col("_slice")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    within = Window.partitionBy(*keys, "slice").orderBy(*order)
    return (df.withColumn("_row", F.row_number().over(within) - 1).join(starts, same)
            .withColumn(rank, F.col("_row") + F.col("start"))
            .drop("_row", "start", "_slice", *[f"_{k}" for k in keys]))


def mixture_shards(docs: DataFrame, shards: int = 16, seed: int = 17,
                   rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Deal every document into ``shards`` shards of equal row counts and mixture.

    Takes ``doc_id``, ``text``, ``source``; returns ``doc_id``, ``source``,
    ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` (from 0) and ``slot``
    (the row's place in its shard, gapless from 0). Row counts of shards differ by
    one at most. A null source is a source of its own; a null text counts as
    empty; repeated rows are placed one by one; no rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = stored(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id").alias("shuffle")), "shards")
    rows = slim.count()
    slices = rows // rows_per_slice + 1

    shuffled = slim.withColumn("slice", F.expr(f"shiftrightunsigned(shuffle, 33) * {slices}L div {1 << 31}L"))
    ranked = _ranked(shuffled, ["source"], ["shuffle", "doc_id", "text_crc32"], "rank")
    shift = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(SHIFTS)) + 0.5) / SHIFTS
    sizes = slim.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("of_source"))
    spread = (ranked.join(sizes, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("fraction", (F.col("rank") + shift) / F.col("of_source"))
              .withColumn("slice", F.floor(F.col("fraction") * slices)))
    placed = _ranked(spread, [], ["fraction", "source", "shuffle", "doc_id", "text_crc32"], "place")
    shard = F.expr(f"place * {shards}L div {max(rows, 1)}L")
    first = F.expr(f"(shard * {rows}L + {shards - 1}L) div {shards}L")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("place") - first)
            .select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot"))
