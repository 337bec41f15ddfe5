"""Totals, running counts and threshold alerts.

Totals use grouped counts, which Spark pre-aggregates in every task before
the shuffle, so a hot key costs one row per task. Running counts (one output
row per input row carrying the key's count so far) use the bucketed ordered
scan of :mod:`keyflow.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions import messages
from keyflow.operators.sequence import (DEFAULT_BUCKET_MS, DEFAULT_MAX_BUCKET_ROWS, running_count,
                                       with_buckets)


def totals(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """One row per distinct ``key`` with its number of rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def running_counts(df: DataFrame, key: str, order: Sequence[Column | str], lead: Column,
                   lead_per_ms: int = 1, bucket_ms: int = DEFAULT_BUCKET_MS,
                   max_rows: int = DEFAULT_MAX_BUCKET_ROWS, name: str = "n") -> DataFrame:
    """Add ``name`` = count of ``key`` so far along ``order`` (1, 2, ... per key).

    ``lead`` is the leading order column as a long (``lead_per_ms`` units per
    millisecond); it slices each key into buckets so that a hot key is counted
    by many tasks.
    """
    bucketed = with_buckets(df, [key], lead, bucket_ms * lead_per_ms, max_rows)
    return running_count(bucketed, [key], order, "_bucket", name).drop("_bucket")


def arrival_running_counts(df: DataFrame, key: str, tiebreak: Sequence[str],
                           bucket_ms: int = DEFAULT_BUCKET_MS, max_rows: int = DEFAULT_MAX_BUCKET_ROWS,
                           name: str = "n") -> DataFrame:
    """Running counts in arrival order: ``received_at`` then ``tiebreak``."""
    order = [F.col("received_at"), *[F.col(c) for c in tiebreak]]
    return running_counts(df, key, order, F.unix_micros("received_at"), 1000, bucket_ms, max_rows, name)


def threshold_alerts(counted: DataFrame, account: str = "state", threshold: int = 3,
                     n: str = "n") -> DataFrame:
    """Rows whose running count exceeds ``threshold``, with the violation message."""
    return (counted.where(F.col(n) > threshold)
            .withColumn("message", messages.login_violation(account)))


def offenders(df: DataFrame, account: str = "state", threshold: int = 3) -> DataFrame:
    """Accounts with more than ``threshold`` rows, with their totals."""
    return totals(df, account).where(F.col("n") > threshold)
