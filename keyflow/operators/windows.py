"""Time windows: tumbling and sliding counts, and the longest call per window.

Windows are half-open ``[start, start + size)`` and aligned to the epoch; a
sliding window starts at every multiple of the slide. Streams use Spark's
``window`` on the watermarked time column, so that Spark closes and emits each
window once. Batch frames are aggregated by panes (Li et al., "No pane, no
gain", SIGMOD Record 2005): every row is first reduced into the one pane (``gcd(size, slide)`` long) that holds
it, and each window then combines the panes inside it, so rows are never
copied once per window; the copying happens on the much smaller pane table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keyflow.functions import messages
from keyflow.functions.times import epoch_ms

CALL_FIELDS = ("sid", "call_out", "call_in", "call_type", "call_time", "duration")


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def window_column(ts: Column | str, size_ms: int, slide_ms: int | None = None) -> Column:
    """Spark's window struct over timestamp ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if slide_ms is None or slide_ms == size_ms:
        return F.window(ts, _interval(size_ms))
    return F.window(ts, _interval(size_ms), _interval(slide_ms))


def window_bounds(window: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` as epoch ms."""
    return [epoch_ms(F.col(f"{window}.start")).alias("window_start"),
            epoch_ms(F.col(f"{window}.end")).alias("window_end")]


def _use_panes(df: DataFrame, ts: str, size_ms: int, slide_ms: int | None) -> bool:
    return not df.isStreaming and (_is_ms(df, ts) or slide_ms is not None and slide_ms != size_ms)


def _is_ms(df: DataFrame, ts: str) -> bool:
    return df.schema[ts].dataType == LongType()


def _floor_div(x: Column, n: int) -> Column:
    """``x / n`` rounded down, in whole numbers, which hold any 64-bit time exactly."""
    return F.call_function("div", x, F.lit(n)) - F.when((x < 0) & (x % n != 0), 1).otherwise(0)


def _pane(df: DataFrame, ts: str, size_ms: int, slide_ms: int) -> Column:
    """Pane number: panes are ``gcd(size, slide)`` long, so each lies wholly inside or outside a window."""
    return _floor_div(F.col(ts) if _is_ms(df, ts) else epoch_ms(ts), math.gcd(size_ms, slide_ms))


def _window_starts(pane: str, size_ms: int, slide_ms: int) -> Column:
    """Numbers ``k`` of the windows that hold ``pane``; window ``k`` starts at
    ``k * slide``, and its start lies in ``[pane_end - size, pane_start]``."""
    g = math.gcd(size_ms, slide_ms)
    first = _floor_div(F.col(pane) + 1 - size_ms // g + slide_ms // g - 1, slide_ms // g)
    last = _floor_div(F.col(pane), slide_ms // g)
    # With a slide longer than the window a pane may lie between two windows.
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def _bounds_of(start: str, size_ms: int, slide_ms: int) -> list[Column]:
    """The bounds of window number ``start``; null where they exceed 64 bits."""
    first = F.try_multiply(F.col(start), F.lit(slide_ms).cast("long"))
    return [first.alias("window_start"), F.try_add(first, F.lit(size_ms).cast("long")).alias("window_end")]


def windowed_counts(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int,
                    slide_ms: int | None = None, weight: str | None = None) -> DataFrame:
    """Rows (or summed ``weight``) per key and window: ``keys, window_start, window_end, n``.

    In a batch frame ``ts`` may be epoch ms instead of a timestamp.
    """
    slide = slide_ms or size_ms
    n = (F.sum(weight) if weight else F.count(F.lit(1))).cast("long")
    if _use_panes(df, ts, size_ms, slide_ms):
        grouped = df.where(F.col(ts).isNotNull()).groupBy(*keys, _pane(df, ts, size_ms, slide).alias("_start")).agg(n.alias("n"))
        if slide != size_ms:
            spread = grouped.select(*keys, _window_starts("_start", size_ms, slide).alias("_start"), "n")
            grouped = spread.groupBy(*keys, "_start").agg(F.sum("n").cast("long").alias("n"))
        return grouped.select(*keys, *_bounds_of("_start", size_ms, slide), "n").where("window_end is not null")
    grouped = df.groupBy(*keys, window_column(ts, size_ms, slide_ms).alias("window")).agg(n.alias("n"))
    return grouped.select(*keys, *window_bounds(), "n")


def _winner(rank: Sequence[str], carry: Sequence[str]) -> Column:
    # max over a struct compares field by field, so the leading fields rank the
    # rows and the rest ride along with the winner.
    return F.max(F.struct(*[F.col(c).alias(c) for c in (*rank, *carry)]))


def longest_per_window(calls: DataFrame, key: str, ts: str, size_ms: int, slide_ms: int,
                       rank: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Per key and window, the row that is largest on ``rank`` (field by field).

    Returns ``key, window_start, window_end`` and the ``rank`` and ``carry``
    columns of the winner. In a batch frame ``ts`` may be epoch ms instead of a
    timestamp, so that any 64-bit time has its windows. Partial aggregation keeps one candidate per key and
    window (or pane) in each task before the shuffle.
    """
    fields = [F.col(f"best.{c}").alias(c) for c in (*rank, *carry)]
    if _use_panes(calls, ts, size_ms, slide_ms):
        panes = calls.groupBy(key, _pane(calls, ts, size_ms, slide_ms).alias("_pane")).agg(
            _winner(rank, carry).alias("_best"))
        spread = panes.select(key, _window_starts("_pane", size_ms, slide_ms).alias("_start"), "_best")
        grouped = spread.groupBy(key, "_start").agg(F.max("_best").alias("best"))
        return grouped.select(key, *_bounds_of("_start", size_ms, slide_ms), *fields).where("window_end is not null")
    grouped = calls.groupBy(key, window_column(ts, size_ms, slide_ms).alias("window")).agg(
        _winner(rank, carry).alias("best"))
    return grouped.select(key, *window_bounds(), *fields)


def longest_overall(calls: DataFrame, key: str, rank: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Per key, the row that is largest on ``rank`` over the whole input."""
    grouped = calls.groupBy(key).agg(_winner(rank, carry).alias("best"))
    return grouped.select(key, *[F.col(f"best.{c}").alias(c) for c in (*rank, *carry)])


def window_report(df: DataFrame, fields: Sequence[str] = CALL_FIELDS) -> DataFrame:
    """Add the window report message for the winning call of each window."""
    return df.withColumn("message", messages.window_report("window_start", "window_end", *fields))
