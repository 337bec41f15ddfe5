"""Jobs over the landed line feeds (``raw_lines``) and the document corpus.

Each ``*_from`` function takes a line feed (``line_id, feed, received_at,
line``; the feed filter is applied when a ``feed`` column is present) so that
the same code runs on the landing table, on a stream of it, or on text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import messages
from keyflow.functions.times import epoch_ms, ms_timestamp
from keyflow.operators import counts, ingest, reports, routing, timers, windows
from keyflow.operators.intervals import since_first
from keyflow.operators.sequence import previous_value, sessions, with_buckets
from keyflow.operators.tokens import text_lines, tokenize
from keyflow.plans import calls as call_jobs
from keyflow.plans import people as people_jobs
from keyflow.session import use_utc
from keyflow.sources.lines import feed_lines
from keyflow.sources.tables import read_addresses, read_documents, read_raw_lines

SPACE = " "
COMMA = ","
TUMBLING_MS = 5_000
SLIDING_MS = 5_000
SLIDE_MS = 3_000
SESSION_GAP_MS = 3_000


def _feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return feed_lines(read_raw_lines(spark, data_dir), feed)


def _only(lines: DataFrame, feed: str) -> DataFrame:
    return lines.where(F.col("feed") == feed) if "feed" in lines.columns else lines


# ---- words -------------------------------------------------------------------

def word_tokens(lines: DataFrame, delimiter: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, received_at, [keep], pos, word`` for every token of the words feed."""
    return tokenize(_only(lines, "words"), delimiter, keep=("line_id", "received_at", *keep), token="word")


def word_totals_from(lines: DataFrame, delimiter: str) -> DataFrame:
    return counts.totals(word_tokens(lines, delimiter).select("word"), "word")


def word_totals_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word when lines are split on single spaces."""
    return word_totals_from(_feed(spark, data_dir, "words"), SPACE)


def word_totals_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word when lines are split on commas."""
    return word_totals_from(_feed(spark, data_dir, "words"), COMMA)


def tokenize_words_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the words feed split on single spaces, with 1-based positions."""
    return tokenize(_feed(spark, data_dir, "words"), SPACE)


def tokenize_words_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the words feed split on commas, with 1-based positions."""
    return tokenize(_feed(spark, data_dir, "words"), COMMA)


def word_count_running_from(lines: DataFrame, delimiter: str) -> DataFrame:
    tokens = word_tokens(lines, delimiter)
    order = [F.col("received_at"), F.col("line_id"), F.col("pos")]
    counted = counts.running_counts(tokens, "word", order, F.unix_micros("received_at"), 1000)
    return counted.select("line_id", "pos", "word", "n")


def word_count_space_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every space-split token in arrival order, the word's count so far."""
    return word_count_running_from(_feed(spark, data_dir, "words"), SPACE)


def word_count_comma_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every comma-split token in arrival order, the word's count so far."""
    return word_count_running_from(_feed(spark, data_dir, "words"), COMMA)


def timed_words(lines: DataFrame, delimiter: str) -> DataFrame:
    """Word tokens with ``t`` (arrival ms) and ``ts`` (its timestamp)."""
    tokens = word_tokens(lines, delimiter).withColumn("t", epoch_ms("received_at"))
    return tokens.withColumn("ts", ms_timestamp("t"))


def tumbling_word_count_from(lines: DataFrame) -> DataFrame:
    return windows.windowed_counts(timed_words(lines, SPACE), ["word"], "ts", TUMBLING_MS)


def tumbling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-split words per 5 s tumbling window of arrival time."""
    use_utc(spark)
    return tumbling_word_count_from(_feed(spark, data_dir, "words"))


def sliding_word_count_from(lines: DataFrame) -> DataFrame:
    return windows.windowed_counts(timed_words(lines, SPACE), ["word"], "ts", SLIDING_MS, SLIDE_MS)


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-split words per 5 s window sliding every 3 s of arrival time."""
    use_utc(spark)
    return sliding_word_count_from(_feed(spark, data_dir, "words"))


def session_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-split words per session, a session closing after 3 s without the word."""
    tokens = timed_words(_feed(spark, data_dir, "words"), COMMA).select("word", "t")
    return sessions(tokens, ["word"], "t", SESSION_GAP_MS).select("word", "session_start", "session_end", "n")


def document_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each comma-split word over every line of every document."""
    lines = text_lines(read_documents(spark, data_dir))
    tokens = tokenize(lines, COMMA, keep=(), token="word", positions=False)
    return counts.totals(tokens, "word")


# ---- keyed feed --------------------------------------------------------------

def ingest_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key (second space-delimited field) of each keyed line."""
    return ingest.parse_feed(_feed(spark, data_dir, "keyed"), "keyed")


def keyed_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per key of the keyed feed."""
    keys = ingest.parse_feed(_feed(spark, data_dir, "keyed"), "keyed").select("key")
    return counts.totals(keys, "key")


def keyed_running_count_from(lines: DataFrame) -> DataFrame:
    keyed = ingest.parse_feed(_only(lines, "keyed"), "keyed", keep=("received_at",))
    counted = counts.arrival_running_counts(keyed, "key", ["line_id"])
    return counted.select("line_id", "key", "n")


def checkpointed_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per key of the keyed feed in arrival order (batch form)."""
    return keyed_running_count_from(_feed(spark, data_dir, "keyed"))


# ---- ingest ------------------------------------------------------------------

def _ingest(feed: str, doc: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return ingest.parse_feed(_feed(spark, data_dir, feed), feed)
    job.__name__ = f"ingest_{feed}"
    job.__doc__ = doc
    return job


ingest_calls_space = _ingest("calls", "Typed call records from the space-delimited call feed.")
ingest_calls_comma = _ingest("calls_csv", "Typed call records from the comma-delimited call feed.")
ingest_people = _ingest("people", "Typed person records from the people feed.")
ingest_birthdays = _ingest("birthdays", "Typed birthday records from the birthday feed.")
ingest_logins = _ingest("logins", "Typed login records (32-bit id) from the login feed.")
ingest_arrivals = _ingest("arrivals", "Arrival records (id, name, arrival ms) from the arrivals feed.")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every structured line its feed's rule rejects, with the first failed check."""
    return ingest.all_rejected(read_raw_lines(spark, data_dir))


def feed_health_from(lines: DataFrame) -> DataFrame:
    """``feed, hour_start, n_lines, n_rejected, longest_gap_ms``; the gap is null where no line came before."""
    hour = F.col("t") - F.pmod("t", F.lit(call_jobs.HOUR_MS))
    timed = lines.withColumn("t", epoch_ms("received_at"))
    hours = ingest.with_reasons(timed).groupBy("feed", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("reason").alias("n_rejected"))
    # Lines of one millisecond follow each other without a gap, so one row stands for them.
    arrivals = with_buckets(timed.groupBy("feed", "t").agg(F.count(F.lit(1)).alias("n")), ["feed"], F.col("t"), call_jobs.HOUR_MS)
    before = previous_value(arrivals, ["feed"], ["t"], "_bucket", "t", "before")
    gap = F.coalesce(F.col("t") - F.col("before"), F.when(F.col("n") > 1, F.lit(0)))
    gaps = before.groupBy("feed", hour.alias("hour_start")).agg(F.max(gap).cast("long").alias("longest_gap_ms"))
    return hours.join(gaps, ["feed", "hour_start"])


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, rejected lines and the longest silence of each feed per hour, to catch broken or stalled senders."""
    return feed_health_from(read_raw_lines(spark, data_dir))


# ---- reports and alerts from feeds -------------------------------------------

def call_report_file_from(lines: DataFrame) -> DataFrame:
    calls = ingest.parse_feed(_only(lines, "calls"), "calls")
    return reports.call_reports(calls, id_col="line_id", strict_range=True)


def call_report_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call reports from the space-delimited call feed."""
    use_utc(spark)
    return call_report_file_from(_feed(spark, data_dir, "calls"))


def birthday_report_from(lines: DataFrame) -> DataFrame:
    people = ingest.parse_feed(_only(lines, "birthdays"), "birthdays")
    return people.select("line_id", "name", "birthday",
                         messages.birthday_report("name", epoch_ms("birthday")).alias("message"))


def birthday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and birthday report from the birthday feed."""
    use_utc(spark)
    return birthday_report_from(_feed(spark, data_dir, "birthdays"))


def login_violation_alert_from(lines: DataFrame) -> DataFrame:
    logins = ingest.parse_feed(_only(lines, "logins"), "logins", keep=("received_at",))
    counted = counts.arrival_running_counts(logins, "state", ["line_id"])
    return counts.threshold_alerts(counted).select("line_id", "state", "n", "message")


def login_violation_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation alerts for each account's 4th and later valid login line."""
    return login_violation_alert_from(_feed(spark, data_dir, "logins"))


def route_people_lines_from(lines: DataFrame) -> DataFrame:
    people = ingest.parse_feed(_only(lines, "people"), "people")
    return people.select("line_id", "id", "name", "sex", routing.route_by_sex("sex").alias("route"))


def route_people_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed people lines routed three ways by the sex field."""
    return route_people_lines_from(_feed(spark, data_dir, "people"))


def address_lookup_lines_from(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    people = ingest.parse_feed(_only(lines, "people"), "people")
    return people_jobs.address_lookup_from(people, addresses, id_col="line_id")


def address_lookup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed people lines with the address appended to the description."""
    return address_lookup_lines_from(_feed(spark, data_dir, "people"), read_addresses(spark, data_dir))


def cancellable_alert_lines_from(lines: DataFrame) -> DataFrame:
    people = ingest.parse_feed(_only(lines, "people"), "people", keep=("received_at",))
    alerts = people_jobs.cancellable_alerts_from(people, seq="line_id")
    return timers.with_alert_message(alerts, "id").select("id", "fire_ms", "message")


def cancellable_alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cancellable per-id alert over parsed people lines, on arrival time."""
    use_utc(spark)
    return cancellable_alert_lines_from(_feed(spark, data_dir, "people"))


def elapsed_since_first_lines_from(lines: DataFrame) -> DataFrame:
    arrivals = ingest.parse_feed(_only(lines, "arrivals"), "arrivals", keep=("received_at",))
    later = since_first(arrivals, "name", "arrival_ms", ["received_at", "line_id"], name="first_ms")
    return later.select("line_id", "name", (F.col("arrival_ms") - F.col("first_ms")).alias("elapsed_ms"),
                        messages.elapsed_label(messages.ELAPSED_BEFORE, "first_ms").alias("before"),
                        messages.elapsed_label(messages.ELAPSED_AFTER, "arrival_ms").alias("after"))


def elapsed_since_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every later arrival of a name, ms since the name's first arrival."""
    use_utc(spark)
    return elapsed_since_first_lines_from(_feed(spark, data_dir, "arrivals"))


#: The winner of a window is the longest call; ties go to the latest arrival.
LINE_RANK = ("duration", "received_at", "line_id")


def longest_line_per_window(lines: DataFrame) -> DataFrame:
    """The longest call of each station and window."""
    calls = ingest.parse_feed(_only(lines, "calls_csv"), "calls_csv", keep=("received_at",))
    return windows.longest_per_window(calls, "sid", "call_time", call_jobs.LONGEST_WINDOW_MS, call_jobs.LONGEST_SLIDE_MS,
                                      LINE_RANK, ("call_out", "call_in", "call_type", "call_time"))


def line_window_report(best: DataFrame) -> DataFrame:
    return windows.window_report(best).select(
        "sid", "window_start", "window_end", "line_id", "call_time", "duration", "message")


def longest_call_window_lines_from(lines: DataFrame) -> DataFrame:
    return line_window_report(longest_line_per_window(lines))


def longest_call_window_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest call per station and 10 s window sliding every 5 s, from the comma call feed."""
    use_utc(spark)
    return longest_call_window_lines_from(_feed(spark, data_dir, "calls_csv"))
