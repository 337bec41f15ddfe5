"""Jobs over the landed call records (``station_calls``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.times import epoch_ms
from keyflow.operators import lateness, reports, routing, timers, windows
from keyflow.operators.intervals import since_previous
from keyflow.operators.overlaps import interval_end, overlap_counts, peak_overlap
from keyflow.operators.quantiles import exact_quantile
from keyflow.operators.sequence import DEFAULT_MAX_BUCKET_ROWS, next_match, previous_value, sessions, with_buckets
from keyflow.session import use_utc
from keyflow.sources.tables import read_calls

# Window sizes, in ms, of the call jobs.
LONGEST_WINDOW_MS = 10_000
LONGEST_SLIDE_MS = 5_000
COUNT_WINDOW_MS = 5_000
WATERMARK_DELAY_MS = 3_000
SESSION_GAP_MS = 3_000
NOTIFY_DELAY_MS = 5_000
HOUR_MS = 3_600_000

# Calls that one task tells apart by their ids; so many take it some 100 MB.
TASK_CALLS = 500_000

FAILED_TYPES = ("fail", "busy", "barring")
# More failed calls in a row than this make an outage.
FAILED_IN_A_ROW = 3

# The winner of a window is the longest call; ties go to the latest arrival.
WINNER_RANK = ("duration", "received_at", "call_id")
WINNER_CARRY = ("sid", "call_out", "call_in", "call_type", "call_time")
LONGEST_COLUMNS = ("sid", "window_start", "window_end", "call_id", "call_out", "call_in",
                   "call_type", "call_time", "duration", "message")


def longest_call_window_from(calls: DataFrame, size_ms: int = LONGEST_WINDOW_MS,
                             slide_ms: int = LONGEST_SLIDE_MS) -> DataFrame:
    """Longest call per station and sliding window of call time, with the report text.

    Works on a batch frame or on a stream (watermarked on ``ts``).
    """
    time = "ts" if "ts" in calls.columns else "call_time"
    best = windows.longest_per_window(calls.where(F.col("duration").isNotNull()), "sid", time, size_ms, slide_ms,
                                      WINNER_RANK, WINNER_CARRY[1:])
    return windows.window_report(best).select(*LONGEST_COLUMNS)


def longest_call_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest call per station in each 10 s window sliding every 5 s."""
    use_utc(spark)
    return longest_call_window_from(read_calls(spark, data_dir))


def longest_call_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single longest call of each station over the whole input."""
    calls = read_calls(spark, data_dir).where(F.col("duration").isNotNull())
    best = windows.longest_overall(calls, "sid", WINNER_RANK, WINNER_CARRY[1:])
    return best.select("sid", "call_id", "call_out", "call_in", "call_type", "call_time", "duration")


def station_call_counts_from(calls: DataFrame, size_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    return windows.windowed_counts(calls, ["sid"], "ts" if "ts" in calls.columns else "call_time", size_ms)


def station_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per station in 5 s tumbling windows of call time."""
    use_utc(spark)
    return station_call_counts_from(read_calls(spark, data_dir))


def caller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each caller's calls grouped into sessions split by gaps over 3 s."""
    calls = read_calls(spark, data_dir).select("call_out", "call_time")
    return sessions(calls, ["call_out"], "call_time", SESSION_GAP_MS).select(
        "call_out", "session_start", "session_end", "n")


def caller_call_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller, ms between each call's start and the previous call's start."""
    calls = read_calls(spark, data_dir).select("call_id", "call_out", "call_time", "received_at")
    order = [F.col("call_time"), F.col("received_at"), F.col("call_id")]
    later = since_previous(calls, "call_out", "call_time", order, name="prev_time")
    return later.select("call_id", "call_out", "call_time",
                        (F.col("call_time") - F.col("prev_time")).alias("gap_ms"))


def call_report_from(calls: DataFrame) -> DataFrame:
    return reports.call_reports(calls)


def call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller, callee, start and end report for every call with a callee."""
    use_utc(spark)
    return call_report_from(read_calls(spark, data_dir))


def export_call_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls as comma-delimited lines in the feed's field order."""
    return reports.export_lines(read_calls(spark, data_dir))


def duration_parity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls labelled even or odd by duration (rows without duration dropped)."""
    calls = read_calls(spark, data_dir).where(F.col("duration").isNotNull())
    return calls.select("call_id", "duration", routing.parity("duration").alias("parity"))


def delayed_ok_notification_from(calls: DataFrame, delay_ms: int = NOTIFY_DELAY_MS) -> DataFrame:
    ok = calls.where(F.col("call_type") == "ok").select("sid", epoch_ms("received_at").alias("t"))
    return timers.delayed_notifications(ok, "sid", "t", delay_ms)


def delayed_ok_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """A notification per station 5 s after each 'ok' call arrives; equal ones fire once."""
    return delayed_ok_notification_from(read_calls(spark, data_dir))


def redelivered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records that arrived more than once (equal ``call_id``), with their copy count.

    Collectors redeliver records; copies are equal in every column, so the id
    identifies them. A grouped count pre-aggregates in every task.
    """
    calls = read_calls(spark, data_dir).select("call_id", "sid")
    return (calls.groupBy("call_id", "sid").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _tasks(calls: DataFrame) -> int:
    """How many tasks to deal a table of calls to, so that the memory of each doesn't grow with the table."""
    # Of a table in files this reads only the row counts.
    return max(calls.sparkSession.sparkContext.defaultParallelism, calls.count() // TASK_CALLS + 1)


def _distinct_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Each call once: redelivered copies are equal in every column. Null and negative durations are 0."""
    calls = read_calls(spark, data_dir)
    calls = calls.select("call_id", *columns, "duration").repartition(_tasks(calls), "call_id").distinct()
    return calls.withColumn("duration", F.greatest(F.col("duration"), F.lit(0).cast("long")))


def station_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, call seconds and the share of failed calls per station and hour of call time."""
    calls = _distinct_calls(spark, data_dir, "sid", "call_type", "call_time")
    failed = F.coalesce(F.col("call_type").isin(*FAILED_TYPES), F.lit(False)).cast("int")
    hour = F.col("call_time") - F.pmod("call_time", F.lit(HOUR_MS))
    return calls.groupBy("sid", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_calls"), F.sum("duration").alias("call_seconds"), F.avg(failed).alias("failed_share"))


def number_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone number: calls and seconds made and received, and the numbers it was in contact with.

    Calls are first summed per pair of numbers, so a busy number reaches its
    task as one row per contact.
    """
    calls = _distinct_calls(spark, data_dir, "call_out", "call_in")
    callee = F.when(F.col("call_in") != reports.NO_CALLEE, F.col("call_in"))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def side(number, other, made, received):
        return F.struct(number.alias("number"), other.alias("other"), made.alias("calls_made"), received.alias("calls_received"),
                        (made * F.col("duration")).alias("seconds_made"), (received * F.col("duration")).alias("seconds_received"))

    sides = calls.select(F.inline(F.array(side(F.col("call_out"), callee, one, none), side(callee, F.col("call_out"), none, one))))
    sums = [F.sum(c).alias(c) for c in ("calls_made", "calls_received", "seconds_made", "seconds_received")]
    pairs = sides.where("number is not null").groupBy("number", "other").agg(*sums)
    return pairs.groupBy("number").agg(*sums, F.count("other").alias("contacts"))


def late_call_rows_from(calls: DataFrame, size_ms: int = LONGEST_WINDOW_MS,
                        slide_ms: int = LONGEST_SLIDE_MS,
                        disorder_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Calls that arrive after at least one of their windows has closed."""
    arrival = epoch_ms("received_at")
    marked = lateness.watermark_before(calls, "call_time", arrival,
                                       [F.col("received_at"), F.col("call_id")], disorder_ms)
    marked = marked.withColumn("windows_dropped",
                               lateness.dropped_windows("call_time", "watermark_ms", size_ms, slide_ms))
    return marked.where(F.col("windows_dropped") > 0).select(
        "call_id", "sid", "call_out", "call_in", "call_type", "call_time", "duration",
        "received_at", "watermark_ms", "windows_dropped")


def late_call_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the calls the 3 s watermark window job drops as too late."""
    return late_call_rows_from(read_calls(spark, data_dir))


def _lasting_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Each call that takes time, once, with its ``end``."""
    calls = read_calls(spark, data_dir)
    lasting = calls.where("duration > 0").select("call_id", *columns, "call_time", "duration")
    return lasting.repartition(_tasks(calls), "call_id").distinct().withColumn("end", interval_end("call_time", "duration"))


def station_peak_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most calls each station carried at the same time, and when that first was so."""
    peaks = peak_overlap(_lasting_calls(spark, data_dir, "sid"), "sid", "call_time", "end",
                         tasks=2 * _tasks(read_calls(spark, data_dir)))
    return peaks.select("sid", F.col("peak").alias("peak_calls"), F.col("peak_at").alias("peak_ms"))


def cloned_number_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls during which the same number also calls at another station, a sign of a cloned number."""
    calls = _lasting_calls(spark, data_dir, "call_out", "sid")
    clashes = overlap_counts(calls, ["call_out"], "call_id", "call_time", "end", "n_clashes", apart="sid",
                             tasks=4 * _tasks(read_calls(spark, data_dir)))
    return clashes.where("n_clashes > 0").select("call_id", "call_out", "sid", "call_time", "n_clashes")


def station_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each station's calls arrive behind the newest call seen from any station."""
    calls = read_calls(spark, data_dir).select("call_id", "sid", "call_time", "received_at").distinct()
    seen = lateness.watermark_before(calls, "call_time", epoch_ms("received_at"), [F.col("received_at"), F.col("call_id")], 0, name="newest")
    lags = seen.select("sid", (F.greatest("newest", "call_time") - F.col("call_time")).alias("lag"))
    late = F.count_if(F.col("lag") > WATERMARK_DELAY_MS)
    profile = lags.groupBy("sid").agg(F.count(F.lit(1)).alias("n_calls"), late.alias("n_late"), F.max("lag").alias("max_lag_ms"))
    return profile.join(exact_quantile(lags, "sid", "lag", 99, "p99_lag_ms"), "sid").select(
        "sid", "n_calls", "n_late", "p99_lag_ms", "max_lag_ms")


def station_outages_from(calls: DataFrame, max_rows: int = DEFAULT_MAX_BUCKET_ROWS) -> DataFrame:
    tried = calls.where(F.col("call_type").isin("ok", *FAILED_TYPES)).select(
        "call_id", "sid", "call_out", "call_type", "call_time").distinct()
    bucketed = with_buckets(tried, ["sid"], F.col("call_time"), HOUR_MS, max_rows)
    # Failed calls belong to one run if the same connected call is the next after them.
    runs = next_match(bucketed, ["sid"], ["call_time", "call_id"], "_bucket", F.col("call_type") == "ok", "connected")
    outages = runs.where("call_type != 'ok'").groupBy("sid", "connected").agg(
        F.min(F.struct("call_time", "call_id")).alias("first"), F.count(F.lit(1)).alias("n_failed"),
        F.count_distinct("call_out").alias("n_callers")).where(F.col("n_failed") > FAILED_IN_A_ROW)
    return outages.select("sid", F.col("first.call_id").alias("first_call_id"), F.col("first.call_time").alias("outage_start"),
                          F.col("connected.call_time").alias("outage_end"), "n_failed", "n_callers")


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a station connected none of several calls, and how many callers that hit."""
    return station_outages_from(read_calls(spark, data_dir))


def station_moves_from(calls: DataFrame, max_rows: int = DEFAULT_MAX_BUCKET_ROWS) -> DataFrame:
    calls = calls.select("call_id", "call_out", "sid", "call_time").distinct().withColumn("at", F.struct("sid", "call_time"))
    bucketed = with_buckets(calls, ["call_out"], F.col("call_time"), HOUR_MS, max_rows)
    steps = previous_value(bucketed, ["call_out"], ["call_time", "call_id"], "_bucket", "at", "before", monotone=False)
    moves = steps.where("before.sid != sid").select(
        F.struct(F.col("before.sid").alias("from_sid"), F.col("sid").alias("to_sid")).alias("way"), "call_out",
        (F.col("call_time") - F.col("before.call_time")).alias("gap"))
    callers = moves.groupBy("way", "call_out").agg(F.count(F.lit(1)).alias("n"))
    ways = callers.groupBy("way").agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_callers"))
    return ways.join(exact_quantile(moves, "way", "gap", 50, "median_gap_ms"), "way").select(
        "way.from_sid", "way.to_sid", "n_moves", "n_callers", "median_gap_ms")


def station_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often callers move between two stations from one call to the next, and how long it takes."""
    return station_moves_from(read_calls(spark, data_dir))
