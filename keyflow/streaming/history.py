"""Per-key results that depend on the order of events, right in whatever order files land.

Every event is kept with its place in its key's history: ``n`` (its number), ``first_ms`` (the time
of the first event) and ``prev_ms`` (that of the one before). A micro-batch whose events follow all
earlier ones of their keys only adds rows. One that holds a late event also rewrites the rows after it,
which its arrival changes: those of the same bucket of keys, from the event's slice of time on.
The final table therefore equals the batch job over all events.

A key's events are numbered by Spark's ordered scans, which spread a busy key over many tasks; nothing
is folded in one Python process, and a restart needs no state but the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.times import epoch_ms
from keyflow.operators.sequence import DEFAULT_BUCKET_MS, previous_value, running_count, with_buckets
from keyflow.sources.parts import PART, PartTables, read_parts

EVENTS, KEYS = "events", "keys"
#: Keys are dealt into so many buckets and their events into slices of so many ms. A late event
#: rewrites the later slices of its bucket, so both should leave parts of about 100 MB.
KEY_BUCKETS = 8
SLICE_MS = 6 * 3_600_000
#: A part that has grown by this many micro-batches is written anew as one.
MOST_FOLDERS = 24


def keep_history(path: str, key: str, order: Sequence[str], buckets: int = KEY_BUCKETS,
                 slice_ms: int = SLICE_MS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that keeps the history of each ``key`` below ``path``.

    ``order`` names the arrival time and the columns that break its ties; rows equal in all of them
    must be equal. Keys must not be null. ``buckets`` and ``slice_ms`` must stay as they are for a
    given ``path``. A retried micro-batch changes nothing. :func:`events` and :func:`keys` read the tables.
    """
    arrival, order = order[0], list(order)
    bucket, slot = F.pmod(F.hash(key), F.lit(buckets)), F.floor(F.col("t") / slice_ms)
    stores: list[PartTables] = []

    def from_slot(starts: dict[int, int]) -> Column:
        """Whether a row lies in a part that is written anew."""
        start = F.lit(None).cast("long")
        for b, s in starts.items():
            start = F.when(bucket == b, F.lit(s)).otherwise(start)
        return F.coalesce(slot >= start, F.lit(False))

    def rewritten(new: DataFrame, known: DataFrame | None, parts: dict[str, list[str]]) -> dict[int, int]:
        """By bucket, the slice from which its events are written anew."""
        starts: dict[int, int] = {}
        if known is not None:
            # One row per bucket at most comes to the driver.
            late = new.join(known.select(key, "last_at"), key).where(F.col(arrival) <= F.col("last_at"))
            starts = {r.b: r.s for r in late.groupBy(bucket.alias("b")).agg(F.min(slot).alias("s")).collect()}
        for name, folders in parts.items():
            b, s = map(int, name.split("_"))
            if len(folders) >= MOST_FOLDERS:
                starts[b] = min(s, starts.get(b, s))
        return starts

    def write(batch: DataFrame, batch_id: int) -> None:
        if not stores:
            stores.append(PartTables(batch.sparkSession, path))
        store, version = stores[0], stores[0].version()
        if batch_id <= version.batch_id:
            return
        new = batch.withColumn("t", epoch_ms(arrival))
        known, earlier = store.read(KEYS, version=version), None
        starts = rewritten(new, known, version.parts.get(EVENTS, {}))
        if starts:
            names = [n for n in version.parts[EVENTS] if int(n.split("_")[1]) >= starts.get(int(n.split("_")[0]), 2 ** 63)]
            earlier = store.read(EVENTS, names, version)
        rows = new if earlier is None else new.unionByName(earlier.select(new.columns))

        # What each key had before these rows: its state at the earliest of them that was kept, or its latest.
        found = _numbered(rows, key, order)
        if known is not None:
            before = known.select(key, F.struct(F.col("n"), F.col("first_ms"), F.col("last_ms")).alias("had"))
            if earlier is not None:
                oldest = earlier.groupBy(key).agg(F.min(F.struct("n", "first_ms", "prev_ms")).alias("o"))
                state = F.struct((F.col("o.n") - 1).alias("n"), F.when(F.col("o.n") > 1, F.col("o.first_ms")).alias("first_ms"),
                                 F.col("o.prev_ms").alias("last_ms"))
                before = before.join(oldest, key, "left").select(key, F.when(F.col("o").isNotNull(), state).otherwise(F.col("had")).alias("had"))
            found = found.join(before, key, "left").withColumns({
                "n": F.col("n") + F.coalesce("had.n", F.lit(0)), "first_ms": F.coalesce("had.first_ms", "first_ms"),
                "prev_ms": F.coalesce("prev_ms", "had.last_ms")}).drop("had")

        latest = found.groupBy(key).agg(F.max("n").alias("n"), F.min("first_ms").alias("first_ms"), F.max("t").alias("last_ms"),
                                        F.max(arrival).alias("last_at"))
        if known is not None:
            latest = latest.unionByName(known).groupBy(key).agg(
                F.max("n").alias("n"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.max("last_at").alias("last_at"))
        placed = found.withColumn(PART, F.concat_ws("_", bucket, slot))
        anew = from_slot(starts)
        replaced = {KEYS: latest.withColumn(PART, bucket.cast("string"))}
        if starts:
            replaced[EVENTS] = placed.where(anew)
        store.publish(batch_id, replaced, {EVENTS: placed.where(~anew)})
    return write


def _numbered(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``n``, ``first_ms`` and ``prev_ms`` within ``rows`` alone."""
    along = [F.col(c) for c in order]
    bucketed = with_buckets(rows, [key], F.unix_micros(order[0]), DEFAULT_BUCKET_MS * 1000)
    counted = running_count(bucketed, [key], along, "_bucket")
    # Equal rows differ in their numbers now, which both columns must go by.
    linked = previous_value(counted, [key], [*along, F.col("n")], "_bucket", "t", "prev_ms").drop("_bucket")
    return linked.join(rows.groupBy(key).agg(F.min("t").alias("first_ms")), key)


@dataclass(frozen=True)
class OrderedJob:
    """A job whose rows depend on the earlier ones of their key: what it keeps and what it returns."""

    key: str
    order: tuple[str, ...]
    rows: Callable[[DataFrame], DataFrame]
    #: From all events with ``t``, ``n``, ``first_ms`` and ``prev_ms`` to the job's rows.
    result: Callable[[DataFrame], DataFrame]

    def writer(self, path: str) -> Callable[[DataFrame, int], None]:
        keep = keep_history(path, self.key, self.order)
        return lambda batch, batch_id: keep(self.rows(batch), batch_id)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """The job's rows as of the last micro-batch."""
        return self.result(events(spark, path))


def events(spark: SparkSession, path: str) -> DataFrame:
    """Every event so far with ``t``, ``n``, ``first_ms`` and ``prev_ms``."""
    return read_parts(spark, path, EVENTS)


def keys(spark: SparkSession, path: str) -> DataFrame:
    """One row per key: its number of events ``n``, ``first_ms`` and ``last_ms``."""
    return read_parts(spark, path, KEYS).drop("last_at")
