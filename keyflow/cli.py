"""Run the jobs from the command line.

``python -m keyflow stream JOB --source S --sink T --checkpoint C`` runs a
feed job as a stream; ``python -m keyflow batch JOB --data D --out O`` runs a
batch job over the landed tables in ``D`` and writes its result to ``O``.

Stream jobs:

The source is a folder of landing files (parquet with ``line_id, feed,
received_at, line``) or, with ``--format text``, of plain text files, whose
lines are numbered and landed below the checkpoint folder first. Lines that the feed's rule rejects go
to ``--quarantine`` through a second query on the same source. The checkpoint
folder keeps progress and state: stopping and starting again with the same
folders resumes where the job left off, and each line is counted once.

Jobs whose results later lines may change (counts, totals, windows, elapsed times) keep a
table in the sink; ``python -m keyflow copy JOB --sink T --out O`` writes its current rows.

``--trigger`` is ``available-now`` (process what is there, then stop), or an
interval such as ``5 seconds`` for a long-running job.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import ingest
from keyflow.plans import calls as call_jobs
from keyflow.plans import feeds as feed_jobs
from keyflow.plans import logins as login_jobs
from keyflow.plans import people as people_jobs
from keyflow.session import build_session, use_utc
from keyflow.sources.jdbc import read_addresses_jdbc
from keyflow.sources.lines import land_text, landed_files, read_feed
from keyflow.sources.tables import ADDRESSES, SCHEMAS
from keyflow.streaming import jobs
from keyflow.streaming.history import OrderedJob
from keyflow.streaming.merged import MergedJob


@dataclass(frozen=True)
class LineJob:
    feed: str
    build: Callable[..., DataFrame] | None = None
    partition_by: tuple[str, ...] = ()
    needs_addresses: bool = False
    table: OrderedJob | MergedJob | None = None     # keeps a table instead of adding rows
    text_column: str | None = None    # column written by a text sink
    trigger: str = "available-now"     # default trigger when none is given


TABLE_FEEDS = {"checkpointed_key_count": "keyed", "login_violation_alert": "logins", "elapsed_since_first_lines": "arrivals",
               "longest_call_window_lines": "calls_csv"}

LINE_JOBS: dict[str, LineJob] = {
    **{name: LineJob(TABLE_FEEDS.get(name, "words"), table=job,
                     trigger="5 seconds" if name == "checkpointed_key_count" else "available-now")
       for name, job in (jobs.ORDERED_LINES | jobs.MERGED_LINES).items()},
    "cancellable_alert_lines": LineJob("people", jobs.cancellable_alert_lines),
    "route_people_lines": LineJob("people", feed_jobs.route_people_lines_from, partition_by=("route",)),
    "address_lookup_lines": LineJob("people", feed_jobs.address_lookup_lines_from, needs_addresses=True),
    "call_report_file": LineJob("calls", feed_jobs.call_report_file_from, text_column="message"),
    "birthday_report": LineJob("birthdays", feed_jobs.birthday_report_from),
    "ingest_calls_space": LineJob("calls", lambda s: ingest.parse_feed(s, "calls")),
    "ingest_calls_comma": LineJob("calls_csv", lambda s: ingest.parse_feed(s, "calls_csv")),
    "ingest_people": LineJob("people", lambda s: ingest.parse_feed(s, "people")),
    "ingest_birthdays": LineJob("birthdays", lambda s: ingest.parse_feed(s, "birthdays")),
    "ingest_logins": LineJob("logins", lambda s: ingest.parse_feed(s, "logins")),
    "ingest_arrivals": LineJob("arrivals", lambda s: ingest.parse_feed(s, "arrivals")),
    "ingest_keyed_lines": LineJob("keyed", lambda s: ingest.parse_feed(s, "keyed")),
}


@dataclass(frozen=True)
class TableStream:
    table: str
    build: Callable[..., DataFrame] | None = None
    kept: OrderedJob | MergedJob | None = None      # keeps a table instead of adding rows
    needs_addresses: bool = False


# Stream jobs over a landed table arriving as files (parquet with the table's columns).
TABLE_STREAMS: dict[str, TableStream] = {
    "stream_call_report": TableStream("station_calls", jobs.call_reports),
    "stream_address_lookup": TableStream("person_events", jobs.address_lookup, needs_addresses=True),
    "stream_login_alerts": TableStream("login_events", kept=jobs.LOGIN_ALERTS),
    "stream_elapsed_since_first": TableStream("person_events", kept=jobs.ELAPSED_SINCE_FIRST),
    "stream_elapsed_since_previous": TableStream("person_events", kept=jobs.ELAPSED_SINCE_PREVIOUS),
    "stream_cancellable_alert": TableStream(
        "person_events", lambda s: jobs.cancellable_alert(s).select("id", "fire_ms", "message")),
    "stream_cancellable_alert_live": TableStream(
        "person_events", lambda s: jobs.cancellable_alert_live(s).select("id", "fire_ms", "message")),
    "stream_longest_call_window_late": TableStream("station_calls", jobs.longest_call_window),
    "stream_station_call_counts": TableStream("station_calls", jobs.station_call_counts),
    "stream_delayed_ok_notification": TableStream("station_calls", jobs.delayed_notifications),
}


def start_table_stream(spark: SparkSession, name: str, source: str, sink: str, checkpoint: str,
                       addresses: str | None = None, trigger: str | None = None,
                       max_files_per_trigger: int | None = None, sink_format: str = "parquet"):
    """Start stream job ``name`` over table files arriving in ``source``."""
    use_utc(spark)
    job = TABLE_STREAMS[name]
    reader = spark.readStream.schema(SCHEMAS[job.table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    if job.needs_addresses:
        return [_start_lookup(spark, name, job.build, rows, addresses, sink, checkpoint,
                              trigger or "available-now", sink_format)]
    if job.kept:
        return [jobs.start(rows, sink, f"{checkpoint}/main", trigger=_trigger(trigger or "available-now"), name=name,
                           foreach_batch=job.kept.writer(sink))]
    return [jobs.start(job.build(rows), sink, f"{checkpoint}/main", fmt=sink_format,
                       trigger=_trigger(trigger or "available-now"), name=name)]


def _start_lookup(spark: SparkSession, name: str, build: Callable[..., DataFrame], rows: DataFrame,
                  addresses: str | None, sink: str, checkpoint: str, trigger: str, sink_format: str):
    """Start a job that looks up each micro-batch in the current address table."""
    if not addresses:
        raise ValueError(f"{name} needs --addresses")

    def current() -> DataFrame:
        if addresses.startswith("jdbc:"):
            return read_addresses_jdbc(spark, addresses)
        return spark.read.schema(ADDRESSES).parquet(addresses)

    return jobs.start(rows, sink, f"{checkpoint}/main", trigger=_trigger(trigger), name=name,
                      foreach_batch=jobs.looked_up(build, current, sink, sink_format))


def _trigger(text: str) -> dict:
    return {"availableNow": True} if text == "available-now" else {"processingTime": text}


def start_line_job(spark: SparkSession, name: str, source: str, sink: str, checkpoint: str,
                   fmt: str = "landing", quarantine: str | None = None,
                   addresses: str | None = None, trigger: str | None = None,
                   max_files_per_trigger: int | None = None, sink_format: str = "parquet"):
    """Start job ``name`` (and its quarantine query); returns the started queries."""
    use_utc(spark)
    job = LINE_JOBS[name]
    trigger = trigger or job.trigger
    queries = []
    if fmt == "text":
        landing = f"{checkpoint}/landed"
        landed = land_text(spark, source, landing, job.feed, f"{checkpoint}/landing", _trigger(trigger), max_files_per_trigger)
        if trigger == "available-now":
            jobs.run_to_end(landed)
        else:
            queries.append(landed)
        source = landed_files(landing)
    lines = read_feed(spark, source, job.feed, streaming=True, max_files_per_trigger=max_files_per_trigger)
    if job.needs_addresses:
        queries.append(_start_lookup(spark, name, job.build, lines, addresses, sink, checkpoint, trigger, sink_format))
    elif job.table:
        queries.append(jobs.start(lines, sink, f"{checkpoint}/main", trigger=_trigger(trigger), name=name,
                                  foreach_batch=job.table.writer(sink)))
    else:
        result = job.build(lines)
        if job.text_column and sink_format == "text":
            result = result.select(job.text_column)
        queries.append(jobs.start(result, sink, f"{checkpoint}/main", fmt=sink_format,
                                  trigger=_trigger(trigger), partition_by=list(job.partition_by) or None,
                                  name=name))
    if quarantine and job.feed in ingest.FEED_RULES:
        rejected = ingest.rejected(ingest.checked(lines, ingest.FEED_RULES[job.feed]))
        queries.append(jobs.start(rejected, quarantine, f"{checkpoint}/quarantine",
                                  trigger=_trigger(trigger), name=f"{name}_quarantine"))
    return queries


def read_result(spark: SparkSession, name: str, sink: str) -> DataFrame:
    """The rows that stream job ``name`` has written to ``sink`` so far."""
    use_utc(spark)
    job = LINE_JOBS[name].table if name in LINE_JOBS else TABLE_STREAMS[name].kept
    return job.read(spark, sink) if job else spark.read.parquet(sink)


@dataclass(frozen=True)
class TableJob:
    build: Callable[[SparkSession, str], DataFrame]
    partition_by: tuple[str, ...] = ()
    text_column: str | None = None


def _table_jobs() -> dict[str, TableJob]:
    jobs_by_name: dict[str, TableJob] = {}
    for module in (call_jobs, people_jobs, login_jobs, feed_jobs):
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and code is not None
                    and getattr(fn, "__module__", None) == module.__name__
                    and code.co_varnames[:2] == ("spark", "data_dir")):
                jobs_by_name[name] = TableJob(fn)
    # Jobs whose result is written as one folder per label, or as text lines.
    jobs_by_name["route_people"] = TableJob(people_jobs.route_people, partition_by=("route",))
    jobs_by_name["route_descriptions"] = TableJob(people_jobs.route_descriptions, partition_by=("route",))
    jobs_by_name["duration_parity_split"] = TableJob(call_jobs.duration_parity_split, partition_by=("parity",))
    jobs_by_name["export_call_lines"] = TableJob(call_jobs.export_call_lines, text_column="line")
    return jobs_by_name


TABLE_JOBS = _table_jobs()


INGEST_FEEDS = {"ingest_calls_space": "calls", "ingest_calls_comma": "calls_csv",
                "ingest_people": "people", "ingest_birthdays": "birthdays", "ingest_logins": "logins",
                "ingest_arrivals": "arrivals", "ingest_keyed_lines": "keyed"}


def run_table_job(spark: SparkSession, name: str, data_dir: str, out: str, fmt: str = "parquet",
                  mode: str = "errorifexists", quarantine: str | None = None) -> None:
    """Run batch job ``name`` over ``data_dir`` and write it to ``out`` in one pass.

    Ingest jobs given a ``quarantine`` folder write the typed rows and the
    rejected lines from one checked pass over the feed.
    """
    if quarantine and name in INGEST_FEEDS:
        from keyflow.sources.tables import read_raw_lines
        ingest.write_ingest(read_raw_lines(spark, data_dir), INGEST_FEEDS[name], out, quarantine, mode)
        return
    job = TABLE_JOBS[name]
    result = job.build(spark, data_dir)
    if fmt == "text":
        if not job.text_column:
            raise ValueError(f"{name} has no text form")
        result.select(job.text_column).write.mode(mode).text(out)
        return
    writer = result.write.mode(mode)
    if job.partition_by:
        writer = writer.partitionBy(*job.partition_by)
    writer.format(fmt).save(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m keyflow", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    stream = commands.add_parser("stream", help="run a feed or table job as a stream")
    stream.add_argument("job", choices=sorted([*LINE_JOBS, *TABLE_STREAMS]))
    stream.add_argument("--source", required=True)
    stream.add_argument("--sink", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--format", default="landing", choices=["landing", "text"])
    stream.add_argument("--quarantine")
    stream.add_argument("--addresses", help="address table: a folder (parquet id, address) or a jdbc: address")
    stream.add_argument("--trigger", help="'available-now' or an interval such as '5 seconds'")
    stream.add_argument("--max-files-per-trigger", type=int)
    stream.add_argument("--sink-format", default="parquet", choices=["parquet", "json", "text"])
    stream.add_argument("--master")
    batch = commands.add_parser("batch", help="run a batch job over landed tables")
    batch.add_argument("job", choices=sorted(TABLE_JOBS))
    batch.add_argument("--data", required=True, help="folder of the landed tables")
    batch.add_argument("--out", required=True)
    batch.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "text"])
    batch.add_argument("--quarantine", help="ingest jobs: folder for rejected lines")
    batch.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append", "overwrite"],
                       help="what to do when the output exists")
    batch.add_argument("--master")
    copy = commands.add_parser("copy", help="write a stream job's current result as one plain table")
    copy.add_argument("job", choices=sorted([*LINE_JOBS, *TABLE_STREAMS]))
    copy.add_argument("--sink", required=True, help="the job's sink")
    copy.add_argument("--out", required=True)
    copy.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    copy.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"keyflow-{args.job}")
    if args.command == "batch":
        use_utc(spark)
        run_table_job(spark, args.job, args.data, args.out, args.format, args.mode, args.quarantine)
        return
    if args.command == "copy":
        read_result(spark, args.job, args.sink).write.format(args.format).save(args.out)
        return
    if args.job in TABLE_STREAMS:
        queries = start_table_stream(spark, args.job, args.source, args.sink, args.checkpoint,
                                     args.addresses, args.trigger, args.max_files_per_trigger,
                                     args.sink_format)
    else:
        queries = start_line_job(spark, args.job, args.source, args.sink, args.checkpoint, args.format,
                                 args.quarantine, args.addresses, args.trigger,
                                 args.max_files_per_trigger, args.sink_format)
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise SystemExit(str(query.exception()))


if __name__ == "__main__":
    main()
