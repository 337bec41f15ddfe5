"""How many intervals of a key are in progress at once, without comparing pairs.

An interval lasts from its start up to, but not including, its end. Starts and ends are sorted along
the time of their key; what is in progress, or overlaps a given interval, follows from how many of
them came before. Keys are cut into buckets of time, and a summary of one row per bucket carries
the counts of earlier buckets, so a busy key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.sequence import DEFAULT_MAX_BUCKET_ROWS, with_buckets

BUCKET_MS = 3_600_000
# Up to so many intervals of a key are sorted in one piece, in some 20 MB.
MAX_WHOLE_ROWS = 100_000


def interval_end(start_ms: str, seconds: str) -> Column:
    """``start_ms`` plus ``seconds``; null where no 64-bit time holds it, so that it never comes."""
    return F.try_add(F.col(start_ms), F.try_multiply(F.col(seconds), F.lit(1000)))


def _point(time: Column, value: int) -> Column:
    return F.struct(time.alias("_t"), F.lit(value).alias("_d"))


def peak_overlap(df: DataFrame, key: str, start: str, end: str, max_rows: int = DEFAULT_MAX_BUCKET_ROWS,
                 tasks: int | None = None) -> DataFrame:
    """Per ``key`` the most intervals in progress at once, ``peak``, and when that is first so, ``peak_at``.

    ``tasks`` is the number of tasks that sort the starts and ends; Spark chooses it if not given.
    """
    changes = df.select(key, F.inline(F.array(_point(F.col(start), 1), _point(F.col(end), -1))))
    bucketed = with_buckets(changes.where("_t is not null"), [key], F.col("_t"), BUCKET_MS, max_rows)
    if tasks:
        bucketed = bucketed.repartition(tasks, key, "_bucket")
    # All changes of one moment count together.
    here = Window.partitionBy(key, "_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inner = bucketed.withColumn("_open", F.sum("_d").over(here))
    buckets = inner.groupBy(key, "_bucket").agg(F.sum("_d").alias("_sum"), F.max("_open").alias("_most"),
                                               F.min_by("_t", F.struct(-F.col("_open"), "_t")).alias("_at"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    peaks = buckets.withColumn("_most", F.col("_most") + F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    best = peaks.groupBy(key).agg(F.min(F.struct((-F.col("_most")).alias("_less"), "_at")).alias("_best"))
    return best.select(key, (-F.col("_best._less")).cast("long").alias("peak"), F.col("_best._at").alias("peak_at"))


def overlap_counts(df: DataFrame, keys: Sequence[str], row_id: str, start: str, end: str, name: str = "n",
                   max_rows: int = DEFAULT_MAX_BUCKET_ROWS, apart: str | None = None, tasks: int | None = None) -> DataFrame:
    """``df`` with ``name``: how many intervals of the same ``keys`` overlap each, itself included.

    These are the ones that start before its end, less those that end by its start. With ``apart``, only
    those that differ in this column count. Intervals without ``row_id`` or ``apart`` count for others but have no row.
    ``tasks`` is the number of tasks that sort the starts and ends; Spark chooses it if not given.
    """
    keys = list(keys)
    for key in keys:
        df = df.where(F.col(key).isNotNull())
    # The list has at most one entry per MAX_WHOLE_ROWS intervals.
    busy = F.broadcast(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > min(max_rows, MAX_WHOLE_ROWS)))
    # Spark moves an anti join below the shuffles of ``df``, which would then run again after the count; an outer join stays here.
    few = df.join(busy, keys, "left").where("_rows is null").select(df.columns)
    few = few.repartition(tasks, *keys) if tasks else few.repartition(*keys)
    found = _whole_counts(few, keys, row_id, start, end, name, apart)
    many = df.join(busy, keys, "left_semi")
    counts = _bucket_counts(many, keys, row_id, start, end, name, max_rows)
    if apart:
        same = _bucket_counts(many, [*keys, apart], row_id, start, end, "_same", max_rows)
        counts = counts.join(same, row_id).select(row_id, (F.col(name) - F.col("_same")).alias(name))
    return found.unionByName(many.join(counts, row_id))


def _points(df: DataFrame, columns: Sequence[str], start: str, end: str) -> DataFrame:
    """A row for the start, ``_d`` 1, and one for the end, ``_d`` 0, of each interval."""
    never = F.lit(2 ** 63 - 1)
    return df.select(*columns, F.inline(F.array(_point(F.col(start), 1), _point(F.coalesce(end, never), 0))))


def _so_far(groups: Sequence[str]) -> Column:
    """At an end the starts before it, at a start less the ends by then, among the same ``groups``."""
    # Of equal times the ends come first: an interval that starts then doesn't overlap them.
    here = Window.partitionBy(*groups).orderBy("_t", "_d").rowsBetween(Window.unboundedPreceding, 0)
    return F.when(F.col("_d") == 1, -F.sum(1 - F.col("_d")).over(here)).otherwise(F.sum("_d").over(here))


def _whole_counts(df: DataFrame, keys: list[str], row_id: str, start: str, end: str, name: str, apart: str | None) -> DataFrame:
    """Overlaps of keys that are sorted in one piece each; ``df`` is partitioned by ``keys``."""
    points = _points(df, df.columns, start, end).withColumn("_n", _so_far(keys))
    if apart:
        points = points.where(F.col(apart).isNotNull()).withColumn("_n", F.col("_n") - _so_far([*keys, apart]))
    return points.where(F.col(row_id).isNotNull()).groupBy(*df.columns).agg(F.sum("_n").alias(name))


def _bucket_counts(df: DataFrame, keys: list[str], row_id: str, start: str, end: str, name: str, max_rows: int) -> DataFrame:
    """Overlaps by ``row_id``, of keys that are cut into buckets of time."""
    bucketed = with_buckets(_points(df, [*keys, row_id], start, end), keys, F.col("_t"), BUCKET_MS, max_rows)
    inner = bucketed.withColumn("_n", _so_far([*keys, "_bucket"]))
    sums = bucketed.groupBy(*keys, "_bucket").agg(F.sum("_d").alias("_b"), F.sum(1 - F.col("_d")).alias("_o"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.select(*keys, "_bucket", F.coalesce(F.sum("_b").over(before), F.lit(0)).alias("_b"),
                          F.coalesce(F.sum("_o").over(before), F.lit(0)).alias("_o"))
    part = F.col("_n") + F.when(F.col("_d") == 1, -F.col("_o")).otherwise(F.col("_b"))
    return inner.join(earlier, [*keys, "_bucket"]).groupBy(row_id).agg(F.sum(part).cast("long").alias(name))
