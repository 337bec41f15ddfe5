"""Elapsed time between a key's events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.sequence import DEFAULT_BUCKET_MS, DEFAULT_MAX_BUCKET_ROWS, previous_value, with_buckets


def since_first(df: DataFrame, key: str, time_ms: str, order: Sequence[str],
                name: str = "first_ms") -> DataFrame:
    """Rows after each key's first one, with ``name`` = the first row's time.

    The first row along ``order`` (whose leading column must order like
    ``time_ms``) is found by a grouped minimum, so no task holds a whole key.
    Exactly one copy of the first row is left out: its exact repeats stay and
    report an elapsed time of 0.
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    firsts = df.groupBy(key).agg(F.min(order_struct).alias("_first"),
                                 F.min(time_ms).alias(name))
    joined = df.join(firsts, key).withColumn("_is_first", order_struct == F.col("_first"))
    later = joined.where(~F.col("_is_first"))
    # Copies of the first row are identical, so keep all but one of them.
    copies = (joined.where(F.col("_is_first"))
              .groupBy(*df.columns, name).agg(F.count(F.lit(1)).alias("_copies"))
              .where(F.col("_copies") > 1)
              .withColumn("_rep", F.explode(F.sequence(F.lit(2), F.col("_copies"))))
              .drop("_copies", "_rep"))
    return later.drop("_first", "_is_first").unionByName(copies)


def since_previous(df: DataFrame, key: str, time_ms: str, order: Sequence[Column | str],
                   bucket_ms: int = DEFAULT_BUCKET_MS, name: str = "prev_ms",
                   lead: Column | None = None, lead_per_ms: int = 1,
                   max_rows: int = DEFAULT_MAX_BUCKET_ROWS) -> DataFrame:
    """Rows after each key's first one, with ``name`` = the preceding row's time.

    ``lead`` (default ``time_ms``) is the leading order column as a long; it
    cuts each key into buckets (see :func:`keyflow.operators.sequence.with_buckets`).
    """
    lead = F.col(time_ms) if lead is None else lead
    bucketed = with_buckets(df, [key], lead, bucket_ms * lead_per_ms, max_rows)
    with_prev = previous_value(bucketed, [key], order, "_bucket", time_ms, name)
    return with_prev.where(F.col(name).isNotNull()).drop("_bucket")
