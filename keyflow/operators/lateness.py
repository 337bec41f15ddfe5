"""Late rows under a bounded-disorder watermark.

Rows arrive in ``arrival`` order. The watermark seen by a row is the largest
event time among all rows that arrived before it, minus the allowed disorder.
A row is late for a window whose last instant (``end - 1``) is at or before
that watermark; such a window has already fired and the row is dropped from
it. The running maximum is global (across keys), so it is computed in slices
of arrival time: each slice scans its own rows, and a small per-slice summary
carries the maximum of everything earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.sequence import time_bucket

# Arrival slice used to spread the global running maximum over tasks, and the
# block of slices whose maxima are carried in one small global pass.
DEFAULT_SLICE_MS = 1_000
DEFAULT_BLOCK_SLICES = 3_600


def earlier_max(summary: DataFrame, order: str, value: str, name: str,
                block: int = DEFAULT_BLOCK_SLICES) -> DataFrame:
    """Add ``name`` = max of ``value`` over all rows with a smaller ``order`` (null if none).

    ``summary`` has one row per ``order`` value. The prefix maximum runs in two
    levels: within blocks of ``block`` consecutive values (one task per
    block), then over the block maxima, one row per block, in a single pass.
    """
    blocked = summary.withColumn("_block", F.floor(F.col(order) / block))
    within = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_in_block", F.max(value).over(within))
    block_max = blocked.groupBy("_block").agg(F.max(value).alias("_block_max"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select("_block", F.max("_block_max").over(before).alias("_from_blocks"))
    return (local.join(carry, "_block")
            .withColumn(name, F.greatest(F.col("_in_block"), F.col("_from_blocks")))
            .drop("_block", "_in_block", "_from_blocks"))


def watermark_before(df: DataFrame, event_ms: str, arrival_ms: Column, order: Sequence[Column],
                     disorder_ms: int, slice_ms: int = DEFAULT_SLICE_MS,
                     name: str = "watermark_ms") -> DataFrame:
    """Add ``name`` = watermark in force when each row arrives (null for the first)."""
    sliced = df.withColumn("_slice", time_bucket(arrival_ms, slice_ms))
    earlier_here = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local_max", F.max(event_ms).over(earlier_here))
    slice_max = sliced.groupBy("_slice").agg(F.max(event_ms).alias("_slice_max"))
    carry = earlier_max(slice_max, "_slice", "_slice_max", "_carry").select("_slice", "_carry")
    joined = local.join(carry, "_slice")
    seen = F.greatest(F.col("_local_max"), F.col("_carry"))
    return (joined.withColumn(name, seen - F.lit(disorder_ms))
            .drop("_slice", "_local_max", "_carry"))


def dropped_windows(event_ms: Column | str, watermark_ms: Column | str, size_ms: int,
                    slide_ms: int) -> Column:
    """How many of a row's sliding windows had closed when it arrived."""
    t = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    wm = F.col(watermark_ms) if isinstance(watermark_ms, str) else watermark_ms
    first = F.floor(t / slide_ms) * slide_ms
    total = F.lit(0)
    for k in range(-(-size_ms // slide_ms)):
        start = first - k * slide_ms
        closed = (t < start + size_ms) & (start + size_ms - 1 <= wm)
        total = total + F.when(closed, 1).otherwise(0)
    return total.cast("int")
