"""Streaming jobs: transforms of streaming frames, and a runner with checkpoints.

Stateless jobs reuse the batch transforms unchanged. Windowed jobs put a
watermark on the event-time column and run in append mode, so each window is
emitted once, when it closes, and its state is then dropped. Timers keep their
state with :mod:`keyflow.streaming.state`. Jobs whose results later rows may
change keep a table: :mod:`keyflow.streaming.history` for what depends on the order of
events, :mod:`keyflow.streaming.merged` for totals and windows that no line is too late for.
Every job runs on a checkpoint, and a restart neither loses nor repeats output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions import messages
from keyflow.functions.times import epoch_ms, in_year_range, ms_timestamp
from keyflow.operators import counts, ingest, timers
from keyflow.operators.lateness import dropped_windows
from keyflow.operators.sequence import sessions
from keyflow.plans import calls as call_jobs
from keyflow.plans import feeds as feed_jobs
from keyflow.plans import people as people_jobs
from keyflow.sources.batches import write_batch
from keyflow.streaming import state
from keyflow.streaming.history import OrderedJob
from keyflow.streaming.merged import MergedJob, by_key, by_time, largest, summed

CALL_WATERMARK = "3 seconds"
ALERT_LATENESS = "10 seconds"


def _watermarked(df: DataFrame, time_ms: str, delay: str, ts: str = "ts") -> DataFrame:
    # A time that no timestamp can hold has no window in a stream, and must not stop it.
    return df.withColumn(ts, F.when(in_year_range(time_ms), ms_timestamp(time_ms))).withWatermark(ts, delay)


# ---- tables ------------------------------------------------------------------

def call_reports(calls: DataFrame) -> DataFrame:
    """Call reports for a call stream (stateless)."""
    return call_jobs.call_report_from(calls)


def address_lookup(people: DataFrame, addresses: DataFrame) -> DataFrame:
    """Person events enriched against the address table.

    Spark lists the files of ``addresses`` once, when that frame is made. To look up
    each micro-batch in the current table, use :func:`looked_up`.
    """
    return people_jobs.address_lookup_from(people, addresses)


def _alerts(seq: str) -> Callable[[DataFrame], DataFrame]:
    return lambda events: counts.threshold_alerts(events, "state").select(seq, "state", "n", "message")


def _elapsed(seq: str, since: str) -> Callable[[DataFrame], DataFrame]:
    """For every event after a name's first, the ms from time ``since`` to its own."""
    return lambda events: events.where("n > 1").select(
        seq, "name", (F.col("t") - F.col(since)).alias("elapsed_ms"),
        messages.elapsed_label(messages.ELAPSED_BEFORE, since).alias("before"),
        messages.elapsed_label(messages.ELAPSED_AFTER, "t").alias("after"))


def _columns(*names: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.select(*names)


#: Violation alerts: every account's 4th and later login in order of arrival.
LOGIN_ALERTS = OrderedJob("state", ("received_at", "login_id"), _columns("login_id", "state", "received_at"), _alerts("login_id"))
_PEOPLE = ("name", ("received_at", "event_id"), _columns("event_id", "name", "received_at"))
ELAPSED_SINCE_FIRST = OrderedJob(*_PEOPLE, _elapsed("event_id", "first_ms"))
ELAPSED_SINCE_PREVIOUS = OrderedJob(*_PEOPLE, _elapsed("event_id", "prev_ms"))


def cancellable_alert(people: DataFrame, seq: str = "event_id", delay_ms: int = 5_000,
                      lateness: str = ALERT_LATENESS) -> DataFrame:
    """Cancellable per-id alerts with arrival time as event time.

    Rows are stamped ``t`` = arrival ms; the watermark trails the latest
    arrival by ``lateness``. Events wait in state until the watermark has passed
    them, so files that land out of order by less than that give the alerts of the
    batch job. No event is dropped: a later one is handled when it comes.
    """
    # Each event comes twice: with its time, to move the watermark, and without one,
    # since Spark drops rows whose time is at or behind the watermark.
    time = ms_timestamp("t")
    timed = (people.withColumn("t", epoch_ms("received_at"))
             .withColumn("ts", F.explode(F.array(time, F.lit(None).cast("timestamp"))))
             .withWatermark("ts", lateness).where("ts is null"))
    acting = (timed.withColumn("_action", timers.action_column("sex"))
              .where(F.when(F.col("ts").isNull(), F.col("_action")).isNotNull())
              .select("id", "t", seq, "_action", "ts"))
    fired = state.cancellable_alerts(acting, "id", "t", seq, "_action", delay_ms)
    return timers.with_alert_message(fired, "id")


def cancellable_alert_live(people: DataFrame, seq: str = "event_id", delay_ms: int = 5_000,
                           arrival_ms: str | None = None) -> DataFrame:
    """Cancellable per-id alerts on the wall clock.

    Without ``arrival_ms`` each event is stamped with the processing time of
    its micro-batch, as a live feed is.
    """
    stamped = people.withColumn("t", F.col(arrival_ms) if arrival_ms else epoch_ms(F.current_timestamp()))
    acting = (stamped.withColumn("_action", timers.action_column("sex"))
              .where(F.col("_action").isNotNull())
              .select("id", "t", seq, "_action"))
    fired = state.cancellable_alerts_live(acting, "id", "t", seq, "_action", delay_ms)
    return timers.with_alert_message(fired, "id")


def delayed_notifications(calls: DataFrame, delay_ms: int = 5_000, lateness: str = "0 seconds") -> DataFrame:
    """One notification per station and time, ``delay_ms`` after each 'ok' call arrives.

    Each distinct ``(sid, fire_ms)`` is emitted once, after the latest arrival of any
    call has passed it by ``lateness``. No 'ok' call is dropped: the notification of one
    that lands after its time is emitted at once, unless it was sent before.
    """
    # As in cancellable_alert, one copy of each call moves the watermark and the other is kept.
    timed = (calls.withColumn("fire_ms", epoch_ms("received_at") + F.lit(delay_ms))
             .withColumn("ts", F.explode(F.array("received_at", F.lit(None).cast("timestamp"))))
             .withWatermark("ts", lateness).where("ts is null"))
    ok = timed.where(F.when(F.col("ts").isNull(), F.col("call_type") == "ok"))
    return state.sent_once(ok.select("sid", "fire_ms", "ts"), "sid", "fire_ms")


def longest_call_window(calls: DataFrame, delay: str = CALL_WATERMARK) -> DataFrame:
    """Longest call per station and 10 s / 5 s window; late calls of closed windows are dropped."""
    return call_jobs.longest_call_window_from(_watermarked(calls, "call_time", delay))


def longest_call_window_and_late(calls: DataFrame, delay: str = CALL_WATERMARK) -> DataFrame:
    """The windows of :func:`longest_call_window`, and as rows with ``late`` the calls that it drops from
    ``windows_dropped`` windows, closed by the watermark ``watermark_ms`` of their micro-batch.

    Both come from one query, so that they share its watermark. Start it with :func:`one_watermark`.
    """
    timed = _watermarked(calls.where("duration is not null"), "call_time", delay).where("ts is not null")
    behind = state.behind_watermark(timed.select("call_id", "sid", "call_out", "call_in", "call_type", "call_time", "duration", "ts"),
                                    "call_time", "call_id")
    # A window is closed once the watermark reaches its end.
    dropped = dropped_windows("call_time", F.col("watermark_ms") - 1, call_jobs.LONGEST_WINDOW_MS, call_jobs.LONGEST_SLIDE_MS)
    late = behind.withColumn("windows_dropped", dropped).where("windows_dropped > 0").drop("ts")
    windows = call_jobs.longest_call_window_from(timed).withColumn("late", F.lit(False))
    return windows.unionByName(late.withColumn("late", F.lit(True)), allowMissingColumns=True)


@contextmanager
def one_watermark(spark: SparkSession) -> Iterator[None]:
    """Queries started within drop late rows by the same watermark that closes windows.

    Otherwise Spark drops them by the one of the micro-batch before, which no step can read.
    """
    name = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def station_call_counts(calls: DataFrame, delay: str = CALL_WATERMARK) -> DataFrame:
    """Calls per station and 5 s window, emitted once per window when it closes."""
    return call_jobs.station_call_counts_from(_watermarked(calls, "call_time", delay))


# ---- line feeds ----------------------------------------------------------------

def _running_words(delimiter: str) -> OrderedJob:
    return OrderedJob("word", ("received_at", "line_id", "pos"), lambda lines: feed_jobs.word_tokens(lines, delimiter),
                      _columns("line_id", "pos", "word", "n"))


def _line_rows(feed: str, *names: str) -> Callable[[DataFrame], DataFrame]:
    return lambda lines: ingest.parse_feed(lines, feed, keep=("received_at",)).select("line_id", *names, "received_at")


def _arrival_counts(lines: DataFrame) -> DataFrame:
    words = feed_jobs.timed_words(lines, feed_jobs.COMMA)
    return words.groupBy("word", "t").agg(F.count(F.lit(1)).alias("n"))


def _sessions(counted: DataFrame) -> DataFrame:
    found = sessions(counted, ["word"], "t", feed_jobs.SESSION_GAP_MS, weight="n")
    return found.select("word", "session_start", "session_end", "n")


_WINDOW = ("window_start", "window_end")
_BY_LINE = ("received_at", "line_id")

#: Jobs over line feeds whose rows depend on all earlier lines of a key.
ORDERED_LINES = {
    "word_count_space_running": _running_words(feed_jobs.SPACE),
    "word_count_comma_running": _running_words(feed_jobs.COMMA),
    "checkpointed_key_count": OrderedJob("key", _BY_LINE, _line_rows("keyed", "key"), _columns("line_id", "key", "n")),
    "login_violation_alert": OrderedJob("state", _BY_LINE, _line_rows("logins", "state"), _alerts("line_id")),
    "elapsed_since_first_lines": OrderedJob("name", _BY_LINE, _line_rows("arrivals", "name"), _elapsed("line_id", "first_ms")),
}
#: Jobs over line feeds that keep one row per word, window or session.
MERGED_LINES = {
    "word_totals_space": MergedJob(lambda s: feed_jobs.word_totals_from(s, feed_jobs.SPACE), summed(["word"]), lambda: by_key("word")),
    "word_totals_comma": MergedJob(lambda s: feed_jobs.word_totals_from(s, feed_jobs.COMMA), summed(["word"]), lambda: by_key("word")),
    "tumbling_word_count": MergedJob(feed_jobs.tumbling_word_count_from, summed(["word", *_WINDOW]), lambda: by_time("window_start")),
    "sliding_word_count": MergedJob(feed_jobs.sliding_word_count_from, summed(["word", *_WINDOW]), lambda: by_time("window_start")),
    "session_word_count": MergedJob(_arrival_counts, summed(["word", "t"]), lambda: by_time("t"), _sessions),
    "longest_call_window_lines": MergedJob(
        feed_jobs.longest_line_per_window, largest(["sid", *_WINDOW], feed_jobs.LINE_RANK), lambda: by_time("window_start"),
        feed_jobs.line_window_report),
}


def cancellable_alert_lines(lines: DataFrame, lateness: str = ALERT_LATENESS) -> DataFrame:
    people = ingest.parse_feed(lines, "people", keep=("received_at",))
    return cancellable_alert(people, seq="line_id", lateness=lateness).select("id", "fire_ms", "message")


# ---- running -------------------------------------------------------------------

def start(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet", mode: str = "append",
          trigger: dict | None = None, partition_by: list[str] | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``df`` into ``sink`` with its checkpoint at ``checkpoint``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` or ``{"processingTime": "5 seconds"}``).
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format(fmt).start(sink)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; raise if it failed.

    With ``timeout_s`` a query that takes longer is stopped and raises, too.
    """
    if timeout_s is None:
        query.awaitTermination()
        return
    finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def looked_up(build: Callable[[DataFrame, DataFrame], DataFrame], addresses: Callable[[], DataFrame], sink: str,
              fmt: str = "parquet"):
    """A ``foreachBatch`` writer that looks up each micro-batch in the address table as it is then.

    ``addresses`` reads the table anew. Results go to one folder per batch id in ``sink``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(build(batch, addresses()), sink, batch_id, fmt)
    return write
