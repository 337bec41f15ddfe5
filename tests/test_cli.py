"""The runnable feed jobs, started twice on the same checkpoint."""

import datetime as dt
import os

import pytest

from keyflow.cli import LINE_JOBS, read_result, start_line_job
from keyflow.plans import feeds as feed_jobs
from keyflow.sources.lines import read_text_lines
from keyflow.sources.tables import RAW_LINES
from keyflow.streaming import history, jobs

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def land(spark, folder, rows):
    spark.createDataFrame(rows, RAW_LINES).coalesce(1).write.mode("append").parquet(folder)


def lines(feed, texts, start):
    return [(start + i, feed, T0 + dt.timedelta(seconds=start + i), t) for i, t in enumerate(texts)]


def run(spark, name, src, sink, cp, **kw):
    kw.setdefault("trigger", "available-now")
    for query in start_line_job(spark, name, src, sink, cp, **kw):
        jobs.run_to_end(query, 180)


def test_keyed_count_resumes_and_counts_each_line_once(spark, tmp_path):
    src, sink, cp, bad = (str(tmp_path / p) for p in ("in", "out", "cp", "bad"))
    first = lines("keyed", ["1 a", "2 b", "3 a", "lonely", "4 a x"], 0)
    second = lines("keyed", ["5 b", "6 a", "7  "], 10)
    land(spark, src, first)
    run(spark, "checkpointed_key_count", src, sink, cp, quarantine=bad)
    land(spark, src, second)
    run(spark, "checkpointed_key_count", src, sink, cp, quarantine=bad)
    got = sorted((r.line_id, r.key, r.n) for r in read_result(spark, "checkpointed_key_count", sink).collect())
    assert got == [(0, "a", 1), (1, "b", 1), (2, "a", 2), (4, "a", 3), (10, "b", 2), (11, "a", 4)]
    totals = {r.key: r.n for r in history.keys(spark, sink).collect()}
    assert totals == {"a": 4, "b": 2}
    assert sorted(r.line_id for r in spark.read.parquet(bad).collect()) == [3, 12]


def test_login_violation_job_matches_batch(spark, tmp_path):
    src, sink, cp = (str(tmp_path / p) for p in ("in", "out", "cp"))
    rows = lines("logins", ["1,jack,ll"] * 5 + ["2,ann,ll"] * 3 + ["x,jack,ll", "3,jack"], 0)
    land(spark, src, rows[:4])
    land(spark, src, rows[4:])
    run(spark, "login_violation_alert", src, sink, cp)
    got = sorted((r.line_id, r.state, r.n) for r in read_result(spark, "login_violation_alert", sink).collect())
    want = sorted((r.line_id, r.state, r.n) for r in
                  feed_jobs.login_violation_alert_from(spark.createDataFrame(rows, RAW_LINES)).collect())
    assert got == want == [(3, "jack", 4), (4, "jack", 5)]


def test_route_job_writes_one_folder_per_route(spark, tmp_path):
    src, sink, cp = (str(tmp_path / p) for p in ("in", "out", "cp"))
    land(spark, src, lines("people", ["1 a women", "2 b man", "3 c woman", "4 d Man", "x e man"], 0))
    run(spark, "route_people_lines", src, sink, cp)
    routes = {r.route for r in spark.read.parquet(sink).collect()}
    assert routes == {"main", "fu", "suTag"}


def test_text_source_and_text_sink(spark, tmp_path):
    src, sink, cp = (str(tmp_path / p) for p in ("in", "out", "cp"))
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "calls.txt").write_text("s1 100 200 ok 1704067200000 65\ns1 100 n ok 1704067200000 65\nbad\n",
                                               encoding="utf-8")
    run(spark, "call_report_file", src, sink, cp, fmt="text", sink_format="text")
    got = [r.value for r in spark.read.text(sink).collect()]
    assert got == ["主叫号码:100,被叫号码:200,呼叫起始时 间:2024-01-01 00:00:00,呼叫结束时间:2024-01-01 00:01:05"]


def test_text_lines_are_numbered_in_order_and_counted_once(spark, tmp_path):
    src, sink, cp = (str(tmp_path / p) for p in ("in", "out", "cp"))
    (tmp_path / "in").mkdir()
    texts = [["x a", "a b", "", "a"], ["b a", "x"]]
    for i, part in enumerate(texts):
        (tmp_path / "in" / f"{i}.txt").write_text("\n".join(part) + "\n", encoding="utf-8")
        run(spark, "word_count_space_running", src, sink, cp, fmt="text")
    run(spark, "word_count_space_running", src, sink, cp, fmt="text")   # nothing new: no repeats
    got = [(r.word, r.n) for r in read_result(spark, "word_count_space_running", sink).orderBy("line_id", "pos").collect()]
    rows = lines("words", sum(texts, []), 0)
    want = feed_jobs.word_count_running_from(spark.createDataFrame(rows, RAW_LINES), " ").orderBy("line_id", "pos")
    assert got == [(r.word, r.n) for r in want.collect()]


def test_text_files_split_into_blocks_keep_the_order_of_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    texts = [[f"{f} {i}" for i in range(3000)] for f in range(3)]
    for i, part in enumerate(texts):
        (tmp_path / "in" / f"{i}.txt").write_text("\n".join(part), encoding="utf-8")
        os.utime(tmp_path / "in" / f"{i}.txt", (1000 - i, 1000 - i))   # the last file is the oldest
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = read_text_lines(spark, str(tmp_path / "in"), "words").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in sorted(got, key=lambda r: r.line_id)] == sum(texts[::-1], [])
    assert {r.line_id for r in got} == set(range(9000))


def test_lookup_finds_an_address_added_while_the_job_runs(spark, tmp_path):
    src, sink, cp, dim = (str(tmp_path / p) for p in ("in", "out", "cp", "dim"))
    address = "id long, address string"
    spark.createDataFrame([(1, "East")], address).write.parquet(dim)
    land(spark, src, lines("people", ["1 kim man"], 0))
    (query,) = start_line_job(spark, "address_lookup_lines", src, sink, cp, addresses=dim, trigger="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame([(2, "West")], address).write.mode("append").parquet(dim)
        land(spark, src, lines("people", ["2 lee women"], 1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted((r.line_id, r.address) for r in spark.read.parquet(sink).collect()) == [(0, "East"), (1, "West")]


def test_word_totals_job_upserts_changed_words(spark, tmp_path):
    src, sink, cp = (str(tmp_path / p) for p in ("in", "out", "cp"))
    land(spark, src, lines("words", ["lo a", "lo"], 0))
    run(spark, "word_totals_space", src, sink, cp)
    land(spark, src, lines("words", ["b lo", ""], 10))
    run(spark, "word_totals_space", src, sink, cp)
    totals = {r.word: r.n for r in read_result(spark, "word_totals_space", sink).collect()}
    assert totals == {"lo": 3, "a": 1, "b": 1, "": 1}


def test_every_job_has_a_feed():
    assert all(job.feed for job in LINE_JOBS.values())


def test_batch_runner_writes_labelled_folders_and_text(spark, tmp_path):
    import os
    from keyflow.cli import TABLE_JOBS, run_table_job
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run_table_job(spark, "duration_parity_split", data, str(tmp_path / "parity"))
    folders = sorted(p.name for p in (tmp_path / "parity").iterdir() if p.name.startswith("parity="))
    assert folders == ["parity=偶数", "parity=奇数"]
    run_table_job(spark, "export_call_lines", data, str(tmp_path / "lines"), fmt="text")
    assert spark.read.text(str(tmp_path / "lines")).count() == spark.read.parquet(f"{data}/station_calls.parquet").count()
    assert "longest_call_window" in TABLE_JOBS and "ingest_people" in TABLE_JOBS


def test_window_and_session_jobs_emit_closed_windows_like_batch(spark, tmp_path):
    from pyspark.sql import functions as F
    from keyflow.session import use_utc
    use_utc(spark)
    texts = ["lo a", "a,b", "lo", "", "lo lo", "b"]
    rows = [(i, "words", T0 + dt.timedelta(milliseconds=t), texts[i]) for i, t in
            enumerate([0, 2500, 3000, 6100, 6200, 9000])]
    # A far-future line closes every open window and session; it is filtered from the output.
    closing = [(99, "words", T0 + dt.timedelta(days=3650), "zz_end")]
    for name, batch_job, key in [("tumbling_word_count", feed_jobs.tumbling_word_count_from, ["word", "window_start"]),
                                 ("session_word_count", None, ["word", "session_start"])]:
        src, sink, cp = (str(tmp_path / name / p) for p in ("in", "out", "cp"))
        for step in (rows[:3], rows[3:], closing, closing):
            land(spark, src, step)
            run(spark, name, src, sink, cp)
        got = read_result(spark, name, sink).where(F.col("word") != "zz_end")
        if batch_job is None:
            from keyflow.operators.sequence import sessions
            tokens = feed_jobs.timed_words(spark.createDataFrame(rows, RAW_LINES), feed_jobs.COMMA)
            want = sessions(tokens.select("word", "t"), ["word"], "t", feed_jobs.SESSION_GAP_MS)
        else:
            want = batch_job(spark.createDataFrame(rows, RAW_LINES))
        cols = want.columns
        assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.collect())), name


FAR = T0 + dt.timedelta(days=3650)
FAR_MS = int(FAR.timestamp() * 1000)
# Closing lines (made up) move each job's watermark past every open window, session and timer.
CLOSING = {"people": "-1 zz_end women", "calls_csv": f"ZZ_END,0,0,x,{FAR_MS},0", "words": "zz_end"}

BATCH_TWINS = {
    "word_count_space_running": lambda lines, dim: feed_jobs.word_count_running_from(lines, " "),
    "word_count_comma_running": lambda lines, dim: feed_jobs.word_count_running_from(lines, ","),
    "sliding_word_count": lambda lines, dim: feed_jobs.sliding_word_count_from(lines),
    "login_violation_alert": lambda lines, dim: feed_jobs.login_violation_alert_from(lines),
    "elapsed_since_first_lines": lambda lines, dim: feed_jobs.elapsed_since_first_lines_from(lines),
    "cancellable_alert_lines": lambda lines, dim: feed_jobs.cancellable_alert_lines_from(lines),
    "longest_call_window_lines": lambda lines, dim: feed_jobs.longest_call_window_lines_from(lines),
    "route_people_lines": lambda lines, dim: feed_jobs.route_people_lines_from(lines),
    "address_lookup_lines": lambda lines, dim: feed_jobs.address_lookup_lines_from(lines, dim),
    "call_report_file": lambda lines, dim: feed_jobs.call_report_file_from(lines),
    "birthday_report": lambda lines, dim: feed_jobs.birthday_report_from(lines),
    "ingest_calls_comma": lambda lines, dim: ingest_rows(lines, "calls_csv"),
    "ingest_arrivals": lambda lines, dim: ingest_rows(lines, "arrivals"),
}


def ingest_rows(lines, feed):
    from keyflow.operators import ingest
    return ingest.parse_feed(lines, feed)


@pytest.mark.parametrize("name", sorted(BATCH_TWINS))
def test_feed_stream_equals_its_batch_form(spark, tmp_path, name):
    import os
    from pyspark.sql import functions as F
    from keyflow.session import use_utc
    use_utc(spark)
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    job = LINE_JOBS[name]
    lines = spark.read.parquet(f"{data}/raw_lines.parquet").where(F.col("feed") == job.feed)
    dim_path = f"{data}/addresses.parquet"
    src, sink, cp = (str(tmp_path / p) for p in ("in", "out", "cp"))
    t = F.unix_millis("received_at")
    lo, hi = lines.agg(F.min(t), F.max(t)).first()
    cut = lo + (hi - lo) // 2
    steps = [lines.where(t < cut), lines.where(t >= cut)]
    if job.feed in CLOSING:
        closing = spark.createDataFrame([(-1, job.feed, FAR, CLOSING[job.feed])], RAW_LINES)
        steps += [closing, closing]
    for step in steps:
        step.write.mode("append").parquet(src)
        run(spark, name, src, sink, cp, addresses=dim_path)
    got = read_result(spark, name, sink)
    if "line_id" in got.columns:
        got = got.where(F.col("line_id") != -1)
    for col in ("sid", "word"):
        if col in got.columns:
            got = got.where(~F.col(col).isin("ZZ_END", "zz_end"))
    want = BATCH_TWINS[name](lines, spark.read.parquet(dim_path))
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_table_stream_job_resumes_on_its_checkpoint(spark, tmp_path):
    import os
    from pyspark.sql import functions as F
    from keyflow.cli import TABLE_STREAMS, start_table_stream
    from keyflow.plans import logins as login_jobs
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    logins = spark.read.parquet(f"{data}/login_events.parquet")
    src, sink, cp = (str(tmp_path / p) for p in ("in", "out", "cp"))
    t = F.unix_millis("received_at")
    cut = logins.agg(F.percentile_approx(t, 0.5)).first()[0]
    for part in (logins.where(t < cut), logins.where(t >= cut)):
        part.write.mode("append").parquet(src)
        for query in start_table_stream(spark, "stream_login_alerts", src, sink, cp):
            jobs.run_to_end(query, 180)
    got, want = read_result(spark, "stream_login_alerts", sink), login_jobs.login_alerts(spark, data)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert "stream_delayed_ok_notification" in TABLE_STREAMS
