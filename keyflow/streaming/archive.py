"""A lasting archive of the call stream: each call once, under the day it was made.

Collectors deliver some calls more than once, at times hours later. New calls are compared with those
stored for the same days only, so nothing has to stay in stream state and no call is too late. What is
new also updates a table of phone numbers, in the same step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.times import in_year_range, ms_timestamp
from keyflow.sources.parts import PART, PartTables, read_parts
from keyflow.streaming.merged import by_key

CALLS, NUMBERS = "calls", "numbers"
#: What a day has from this many micro-batches is written anew as one.
MOST_FOLDERS = 24
NO_DAY = "none"


def archive_calls(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that archives calls below ``path``; a retried micro-batch changes nothing.

    Calls with equal ``call_id`` are copies of one call. A ``call_time`` outside the years 1 to 9999 has no day.
    """
    stores: list[PartTables] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not stores:
            stores.append(PartTables(batch.sparkSession, path))
        store, version = stores[0], stores[0].version()
        if batch_id <= version.batch_id:
            return
        day = F.to_date(ms_timestamp(F.when(in_year_range("call_time"), F.col("call_time"))))
        part = F.coalesce(F.col("call_day").cast("string"), F.lit(NO_DAY))
        dated = batch.withColumn("call_day", day)
        calls, stored = dated.dropDuplicates(["call_id"]), version.parts.get(CALLS, {})
        # The driver gets the names of parts: one per day, and those of the numbers' table. One pass finds both.
        touched = dated.select(F.collect_set(part), F.collect_set(by_key("call_out").cast("string")))
        days, buckets = touched.first() if stored else ([], [])
        known = store.read(CALLS, days, version)
        if known is not None:
            calls = calls.join(known.select("call_id"), "call_id", "left_anti").select(known.columns)
        # What is new is found once, and then read back for the numbers.
        new = store.write(CALLS, calls.withColumn(PART, part))
        numbers = _last_seen(store.read_written(new))
        if known is not None:
            # Copies alone leave the numbers as they are.
            numbers = numbers.unionByName(store.read(NUMBERS, buckets if new.parts else [], version)).groupBy("number").agg(
                F.sum("n_calls").alias("n_calls"), F.max("newest").alias("newest"))
        replaced = {NUMBERS: numbers.withColumn(PART, by_key("number").cast("string"))}
        if grown := [d for d in days if len(stored.get(d, [])) >= MOST_FOLDERS]:
            replaced[CALLS] = store.read(CALLS, grown, version).withColumn(PART, part)
        store.publish(batch_id, replaced, {CALLS: new})
    return write


def _last_seen(calls: DataFrame) -> DataFrame:
    """Calls made per number, and the newest: the largest time, then the latest arrival, then the largest id."""
    newest = F.struct("call_time", "received_at", "call_id", "sid")
    return calls.groupBy(F.col("call_out").alias("number")).agg(F.count(F.lit(1)).alias("n_calls"), F.max(newest).alias("newest"))


def archived_calls(spark: SparkSession, path: str) -> DataFrame:
    """Each archived call with its ``call_day``."""
    return read_parts(spark, path, CALLS).select(
        "call_id", "sid", "call_out", "call_in", "call_type", "call_time", "duration", "received_at", "call_day")


def numbers_last_seen(spark: SparkSession, path: str) -> DataFrame:
    """One row per phone number: how many calls it made, and its newest call."""
    return read_parts(spark, path, NUMBERS).select("number", "n_calls", "newest.call_id", "newest.sid", "newest.call_time")
