"""Ordered scans within a key that stay parallel when one key is hot.

A running count, the previous row's value or a session start depends on
every earlier row of the same key. A window partitioned by the key alone puts
a hot key (a third of all rows, say) into one task. These scans partition by
``(key, bucket)`` instead, where ``bucket`` is a coarse slice of the ordering
time that never decreases along the order. Each bucket is scanned on its own,
and a small per-``(key, bucket)`` summary, one row per slice, carries what the
earlier buckets contribute (row counts, last value, last session start).

Keys must be non-null; ``order`` must be a total order within a key (rows that
tie on it must be identical), and ``bucket`` must be a column of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default slice of the ordering time. Ten seconds bounds a hot key's share of
# one task to ten seconds of its rows, while the summary stays at most one row
# per key and ten seconds (or one per row for sparse keys).
DEFAULT_BUCKET_MS = 10_000


def time_bucket(time_ms: Column | str, bucket_ms: int = DEFAULT_BUCKET_MS) -> Column:
    """Bucket number of an epoch-ms time (floor division)."""
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return F.floor(t / F.lit(bucket_ms)).cast("long")


# A (key, bucket) group with more rows than this is cut into equal sub-ranges
# of its time span, about half this many rows each when spread evenly.
DEFAULT_MAX_BUCKET_ROWS = 2_000_000


def with_buckets(df: DataFrame, keys: Sequence[str], lead: Column, width: int,
                 max_rows: int = DEFAULT_MAX_BUCKET_ROWS, name: str = "_bucket") -> DataFrame:
    """Add ``name``, a bucket that never decreases along the leading order column.

    ``lead`` is the leading order column as a long and ``width`` the bucket
    width in its units. A ``(key, bucket)`` group with ``c > max_rows`` rows
    is cut into ``2 * ceil(c / max_rows)`` equal sub-ranges of the span its
    rows cover, so a burst of one key is spread over many tasks while the
    carried summary grows by at most that many rows. The list of such groups has at most
    ``rows / max_rows`` entries, which bounds what is broadcast. Rows that tie
    on the leading column stay together.
    """
    keys = list(keys)
    marked = (df.withColumn("_lead", lead)
                .withColumn("_coarse", F.floor(F.col("_lead") / F.lit(width)).cast("long")))
    heavy = (marked.groupBy(*keys, "_coarse")
             .agg(F.count(F.lit(1)).alias("_rows"), F.min("_lead").alias("_lo"), F.max("_lead").alias("_hi"))
             .where(F.col("_rows") > max_rows)
             .select(*keys, "_coarse", "_lo", (F.col("_hi") - F.col("_lo") + 1).alias("_span"),
                     (F.ceil(F.col("_rows") / F.lit(max_rows)) * 2).cast("long").alias("_parts")))
    marked = marked.join(F.broadcast(heavy), [*keys, "_coarse"], "left")
    # Equal sub-ranges of the group's own span [lo, hi], so a burst inside the bucket is split too.
    fine = F.when(F.col("_parts").isNotNull(),
                  F.floor((F.col("_lead") - F.col("_lo")) * F.col("_parts") / F.col("_span")).cast("long"))
    bucketed = marked.withColumn(name, F.struct(F.col("_coarse").alias("coarse"), fine.alias("fine")))
    return bucketed.drop("_lead", "_coarse", "_lo", "_span", "_parts")


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  bucket: str, name: str = "n") -> DataFrame:
    """Add ``name`` = 1-based position of each row within its key along ``order``."""
    keys = list(keys)
    local = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    ranked = df.withColumn("_local_n", F.row_number().over(local))
    sizes = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, bucket,
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (ranked.join(offsets, [*keys, bucket])
            .withColumn(name, (F.col("_offset") + F.col("_local_n")).cast("long"))
            .drop("_local_n", "_offset"))


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   bucket: str, value: str, name: str, monotone: bool = True) -> DataFrame:
    """Add ``name`` = ``value`` of the preceding row of the same key; null for the first.

    With ``monotone`` (``value`` never decreases along ``order``, as a time
    does), a bucket's last value is its maximum, a hash aggregate; otherwise
    it is taken by ``max_by`` over the order.
    """
    keys = list(keys)
    order = _cols(order)
    local = Window.partitionBy(*keys, bucket).orderBy(*order)
    lagged = (df.withColumn("_local_prev", F.lag(value).over(local))
                .withColumn("_first_in_bucket", F.row_number().over(local) == 1))
    last_of = F.max(value) if monotone else F.max_by(value, F.struct(*order))
    last = df.groupBy(*keys, bucket).agg(last_of.alias("_last"))
    before = Window.partitionBy(*keys).orderBy(bucket)
    carry = last.select(*keys, bucket, F.lag("_last").over(before).alias("_carry"))
    return (lagged.join(carry, [*keys, bucket])
            .withColumn(name, F.when(F.col("_first_in_bucket"), F.col("_carry"))
                        .otherwise(F.col("_local_prev")))
            .drop("_local_prev", "_first_in_bucket", "_carry"))


def next_match(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str, condition: Column,
               name: str) -> DataFrame:
    """Add ``name`` = the ``order`` columns, as a struct, of the first later row of the same key that meets
    ``condition``; null if there is none. Rows up to one such row share it, which makes it a name for their run.
    """
    keys = list(keys)
    found = df.withColumn("_match", F.when(condition, F.struct(*order)))
    # From the end backwards, so that each row adds to what the rows after it gave.
    later = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c).desc() for c in order])
    here = found.withColumn("_here", F.min("_match").over(later.rowsBetween(Window.unboundedPreceding, -1)))
    firsts = found.groupBy(*keys, bucket).agg(F.min("_match").alias("_first"))
    after = Window.partitionBy(*keys).orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = firsts.select(*keys, bucket, F.min("_first").over(after).alias("_carry"))
    return (here.join(carry, [*keys, bucket]).withColumn(name, F.coalesce("_here", "_carry"))
            .drop("_match", "_here", "_carry"))


def session_starts(df: DataFrame, keys: Sequence[str], time_ms: str, gap_ms: int,
                   bucket: str, order: Sequence[Column | str] | None = None,
                   name: str = "session_start") -> DataFrame:
    """Add ``name`` = start time of each row's session within its key.

    A session is a maximal run of rows whose consecutive times differ by at
    most ``gap_ms``; a larger difference starts a new session. ``time_ms``
    must never decrease along ``order``.

    Each bucket is scanned once for the starts inside it. A per-bucket summary
    (first and last time, last inner start) then decides whether the bucket's
    first row starts a session and which start carries in from earlier
    buckets; it is one row per (key, bucket) and is joined back once.
    """
    keys = list(keys)
    order = _cols(order or [time_ms])
    t = F.col(time_ms)
    local = Window.partitionBy(*keys, bucket).orderBy(*order)
    so_far = local.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag(time_ms).over(local)
    scanned = (df.withColumn("_inner", F.when(prev.isNotNull() & (t - prev > gap_ms), t))
                 .withColumn("_local_start", F.max("_inner").over(so_far)))
    summary = scanned.groupBy(*keys, bucket).agg(
        F.min(time_ms).alias("_first"), F.max(time_ms).alias("_last"), F.max("_inner").alias("_inner_last"))
    along = Window.partitionBy(*keys).orderBy(bucket)
    prev_last = F.lag("_last").over(along)
    summary = summary.withColumn(
        "_first_starts", prev_last.isNull() | (F.col("_first") - prev_last > gap_ms))
    summary = summary.withColumn(
        "_bucket_start", F.coalesce(F.col("_inner_last"), F.when(F.col("_first_starts"), F.col("_first"))))
    carry = summary.select(
        *keys, bucket, "_first", "_first_starts",
        F.max("_bucket_start").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    start = F.coalesce(F.col("_local_start"), F.when(F.col("_first_starts"), F.col("_first")), F.col("_carry"))
    return (scanned.join(carry, [*keys, bucket]).withColumn(name, start)
            .drop("_inner", "_local_start", "_first", "_first_starts", "_carry"))


def sessions(df: DataFrame, keys: Sequence[str], time_ms: str, gap_ms: int,
             bucket_ms: int = DEFAULT_BUCKET_MS, weight: str | None = None,
             max_rows: int = DEFAULT_MAX_BUCKET_ROWS) -> DataFrame:
    """Sessions per key: ``keys, session_start, session_end, n``.

    ``session_end`` is the last time plus the gap and ``n`` the number of rows
    (or the sum of ``weight``). Rows are first reduced to one per
    ``(key, time)`` with map-side partial aggregation, so repeated times of a
    hot key cost one row each in the ordered scan.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, time_ms).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).cast("long").alias("_w"))
    counted = with_buckets(counted, keys, F.col(time_ms), bucket_ms, max_rows=max_rows)
    started = session_starts(counted, keys, time_ms, gap_ms, "_bucket")
    return (started.groupBy(*keys, "session_start")
            .agg((F.max(time_ms) + F.lit(gap_ms)).alias("session_end"),
                 F.sum("_w").cast("long").alias("n")))
