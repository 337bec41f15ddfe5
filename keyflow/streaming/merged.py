"""Aggregates that a stream keeps up to date in one table, one row per group.

Each micro-batch is aggregated as in a batch job; its groups are then merged with those that
the table has. So no row is ever too late, a stream holds no state between micro-batches, and a
busy key reaches the merge as one row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.parts import PART, PartTables, read_parts

TABLE = "groups"
#: A micro-batch rewrites the parts whose groups it changes; a larger table needs more of them.
BUCKETS = 64
SLICE_MS = 6 * 3_600_000
SLICES = 1024


def by_key(key: str) -> Column:
    """Parts by hash of a key."""
    return F.pmod(F.hash(key), F.lit(BUCKETS))


def by_time(time_ms: str) -> Column:
    """Parts by slices of time; slices that are 256 days apart share one, so wild times make no more parts."""
    return F.pmod(F.floor(F.col(time_ms) / SLICE_MS), F.lit(SLICES))


@dataclass(frozen=True)
class MergedJob:
    """``summarise`` turns the rows of a micro-batch into groups, and ``merge`` makes one of equal groups."""

    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    part: Callable[[], Column]
    #: From the table's groups to the job's rows.
    result: Callable[[DataFrame], DataFrame] = lambda groups: groups

    def writer(self, path: str) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that keeps the table below ``path``; a retried micro-batch changes nothing."""
        stores: list[PartTables] = []

        def write(batch: DataFrame, batch_id: int) -> None:
            if not stores:
                stores.append(PartTables(batch.sparkSession, path))
            store, version = stores[0], stores[0].version()
            if batch_id <= version.batch_id:
                return
            part, new = self.part().cast("string"), self.summarise(batch)
            # The driver gets the names of parts, which ``part`` bounds.
            touched = [r[0] for r in new.select(part).distinct().collect()] if version.batch_id >= 0 else []
            known = store.read(TABLE, touched, version)
            if known is not None:
                new = self.merge(new.unionByName(known))
            store.publish(batch_id, {TABLE: new.withColumn(PART, part)})
        return write

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """The job's rows as of the last micro-batch."""
        return self.result(read_parts(spark, path, TABLE))


def summed(keys: Sequence[str], n: str = "n") -> Callable[[DataFrame], DataFrame]:
    """Merge equal groups by adding up their ``n``."""
    return lambda groups: groups.groupBy(*keys).agg(F.sum(n).cast("long").alias(n))


def largest(keys: Sequence[str], rank: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge equal groups by keeping the one that is largest on ``rank``, field by field."""
    def merge(groups: DataFrame) -> DataFrame:
        others = [c for c in groups.columns if c not in (*keys, *rank)]
        best = groups.groupBy(*keys).agg(F.max(F.struct(*rank, *others)).alias("best"))
        return best.select(*[c if c in keys else F.col(f"best.{c}").alias(c) for c in groups.columns])
    return merge
