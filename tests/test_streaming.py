"""Streaming jobs on small made-up inputs: parity with batch, restarts and late rows."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from keyflow.plans import calls as call_jobs
from keyflow.plans import logins as login_jobs
from keyflow.plans import people as people_jobs
from keyflow.session import use_utc
from keyflow.sources.tables import LOGIN_EVENTS, PERSON_EVENTS, STATION_CALLS
from keyflow.streaming import jobs, state

BASE_MS = 1_704_067_200_000   # a multiple of every window size and slide used here


def at(ms):
    return dt.datetime.fromtimestamp((BASE_MS + ms) / 1000, tz=dt.timezone.utc)


def land(spark, batches, schema, folder):
    """Write each batch as its own file, oldest first, so each is one micro-batch."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def source(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def run(df, out, checkpoint, **kw):
    query = jobs.start(df, out, checkpoint, trigger={"availableNow": True}, **kw)
    jobs.run_to_end(query, 180)


def keep(job, stream, path, checkpoint):
    """Run a job that keeps a table."""
    run(stream, path, checkpoint, foreach_batch=job.writer(path))


def same(a, b):
    cols = b.columns
    return a.select(*cols).exceptAll(b).count() == 0 and b.exceptAll(a.select(*cols)).count() == 0


def test_login_alerts_survive_a_restart(spark, tmp_path):
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    rows = [(i, 1, "jack" if i % 3 else "ann", "ll", at(i * 1000)) for i in range(14)]
    rows.append((99, 1, "jack", "ll", at(13500)))
    rows.append((99, 1, "jack", "ll", at(13500)))   # an exact repeat
    land(spark, [rows[:5], rows[5:9]], LOGIN_EVENTS, folder)
    keep(jobs.LOGIN_ALERTS, source(spark, LOGIN_EVENTS, folder), out, cp)
    first = jobs.LOGIN_ALERTS.read(spark, out).count()
    land(spark, [rows[9:]], LOGIN_EVENTS, folder)
    keep(jobs.LOGIN_ALERTS, source(spark, LOGIN_EVENTS, folder), out, cp)
    streamed = jobs.LOGIN_ALERTS.read(spark, out)
    batch = login_jobs.login_alerts_from(spark.createDataFrame(rows, LOGIN_EVENTS))
    assert first > 0 and same(streamed, batch)


def test_cancellable_alert_stream_matches_batch(spark, tmp_path):
    use_utc(spark)
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    events = [(0, "man"), (1000, "man"), (2000, "women"), (3000, "women"), (20000, "man"), (24000, "man"),
              (26000, "women"), (40000, "man"), (45000, "women"), (60000, "man")]
    rows = [(i, 7, "kim", sex, at(t)) for i, (t, sex) in enumerate(events)]
    lee = [(100 + i, 8, "lee", "man", at(t)) for i, t in enumerate([500, 30000])]
    closing = [(999, -1, "end", "women", at(10**9))]   # moves the watermark past every deadline
    # Arrival order: each batch holds the rows that arrived in its time span.
    land(spark, [rows[:4] + lee[:1], rows[4:8] + lee[1:], rows[8:], closing, closing], PERSON_EVENTS, folder)
    rows += lee
    run(jobs.cancellable_alert(source(spark, PERSON_EVENTS, folder)).select("id", "fire_ms", "message"), out, cp)
    streamed = spark.read.parquet(out)
    batch_in = spark.createDataFrame(rows, PERSON_EVENTS)
    batch = people_jobs.cancellable_alerts_from(batch_in)
    got = sorted((r.id, r.fire_ms - BASE_MS) for r in streamed.collect())
    assert got == sorted((r.id, r.fire_ms - BASE_MS) for r in batch.collect())
    assert got == [(7, 5000), (7, 25000), (7, 29000), (7, 45000), (7, 65000), (8, 5500), (8, 35000)]


def test_elapsed_since_first_keeps_the_first_across_batches(spark, tmp_path):
    use_utc(spark)
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    rows = [(1, 1, "kim", "man", at(0)), (2, 1, "kim ", "man", at(10)), (3, 2, "kim", "x", at(2000)),
            (3, 2, "kim", "x", at(2000)), (4, 2, "kim", None, at(7000))]
    land(spark, [rows[:2], rows[2:4], rows[4:]], PERSON_EVENTS, folder)
    keep(jobs.ELAPSED_SINCE_FIRST, source(spark, PERSON_EVENTS, folder), out, cp)
    got = sorted((r.event_id, r.name, r.elapsed_ms) for r in jobs.ELAPSED_SINCE_FIRST.read(spark, out).collect())
    assert got == [(3, "kim", 2000), (3, "kim", 2000), (4, "kim", 7000)]


def test_windows_drop_late_calls_and_emit_once(spark, tmp_path):
    """One station, 10 s windows sliding by 5 s, a 3 s watermark; each list is a micro-batch."""
    use_utc(spark)
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    schedule = [[(101000, 10), (106000, 30), (107000, 30)], [(113000, 5)], [(113500, 4)], [(108000, 99)],
                [(200000, 1)], [(200000, 1)]]
    batches, n = [], 0
    for rows in schedule:
        batch = []
        for t, d in rows:
            batch.append((n, "s1", "100", "200", "ok", BASE_MS + t, d, at(t)))
            n += 1
        batches.append(batch)
    land(spark, batches, STATION_CALLS, folder)
    run(jobs.longest_call_window(source(spark, STATION_CALLS, folder)), out, cp)
    got = {r.window_start - BASE_MS: (r.call_time - BASE_MS, r.duration) for r in spark.read.parquet(out).collect()}
    assert got[95000] == (101000, 10)
    assert got[100000] == (107000, 30)       # the late call of this closed window is dropped
    assert got[105000] == (108000, 99)       # ...but still counts in the window that was open
    assert got[110000] == (113000, 5)


def test_call_report_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    use_utc(spark)
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    rows = [(i, "s1", "100", "n" if i % 4 == 0 else "200", "ok", BASE_MS + i, i % 3 or None, at(i)) for i in range(12)]
    land(spark, [rows[:6]], STATION_CALLS, folder)
    run(jobs.call_reports(source(spark, STATION_CALLS, folder)), out, cp)
    run(jobs.call_reports(source(spark, STATION_CALLS, folder)), out, cp)   # nothing new: no repeats
    land(spark, [rows[6:]], STATION_CALLS, folder)
    run(jobs.call_reports(source(spark, STATION_CALLS, folder)), out, cp)
    batch = call_jobs.call_report_from(spark.createDataFrame(rows, STATION_CALLS))
    assert same(spark.read.parquet(out), batch)
    assert os.path.isdir(os.path.join(out, "_spark_metadata"))


def test_address_lookup_uses_the_current_table(spark, tmp_path):
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    dim = str(tmp_path / "dim")
    spark.createDataFrame([(1, "East")], "id long, address string").write.parquet(dim)
    land(spark, [[(1, 1, "kim", "man", at(0))]], PERSON_EVENTS, folder)
    run(jobs.address_lookup(source(spark, PERSON_EVENTS, folder), spark.read.parquet(dim)), out, cp)
    spark.createDataFrame([(2, "West")], "id long, address string").write.mode("append").parquet(dim)
    land(spark, [[(2, 2, "lee", "women", at(1))]], PERSON_EVENTS, folder)
    run(jobs.address_lookup(source(spark, PERSON_EVENTS, folder), spark.read.parquet(dim)), out, cp)
    got = sorted((r.event_id, r.message) for r in spark.read.parquet(out).collect())
    assert got == [(1, "id:1名字:kim性别:man地址:East"), (2, "id:2名字:lee性别:women地址:West")]
    assert F is not None


def test_delayed_notifications_fire_once_after_their_time(spark, tmp_path):
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    rows = [(1, "s1", "1", "2", "ok", 0, 1, at(0)), (2, "s1", "1", "2", "ok", 0, 1, at(0)),
            (3, "s1", "1", "2", "ok", 0, 1, at(1000)), (4, "s1", "1", "2", "fail", 0, 1, at(2000)),
            (5, "s2", "1", "2", "OK", 0, 1, at(2500))]
    later = [(6, "s9", "1", "2", "x", 0, 1, at(60000))]
    land(spark, [rows[:2], rows[2:], later, later], STATION_CALLS, folder)
    run(jobs.delayed_notifications(source(spark, STATION_CALLS, folder)), out, cp)
    got = sorted((r.sid, r.fire_ms - BASE_MS) for r in spark.read.parquet(out).collect())
    assert got == [("s1", 5000), ("s1", 6000)]


def test_notifications_wait_for_a_later_arrival_and_lose_no_station(spark, tmp_path):
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    same_ms = [[(i, f"s{i}", "1", "2", "ok", 0, 1, at(0))] for i in range(3)]
    land(spark, [*same_ms, [(7, "s7", "1", "2", "x", 0, 1, at(4000))]], STATION_CALLS, folder)
    run(jobs.delayed_notifications(source(spark, STATION_CALLS, folder)), out, cp)
    assert spark.read.schema("sid string").parquet(out).count() == 0
    land(spark, [[(8, "s8", "1", "2", "x", 0, 1, at(5001))]] * 2, STATION_CALLS, folder)
    run(jobs.delayed_notifications(source(spark, STATION_CALLS, folder)), out, cp)
    assert sorted(r.sid for r in spark.read.parquet(out).collect()) == ["s0", "s1", "s2"]


def test_a_late_call_is_notified_once(spark, tmp_path):
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    call = lambda i, sid, ms: [(i, sid, "1", "2", "ok", 0, 1, at(ms))]
    # The files of s2 land a minute behind; s1's first call is delivered again.
    land(spark, [call(1, "s1", 0), call(2, "s1", 60000), call(2, "s1", 60000), call(3, "s2", 1000),
                 call(3, "s2", 1000), call(1, "s1", 0)], STATION_CALLS, folder)
    run(jobs.delayed_notifications(source(spark, STATION_CALLS, folder)), out, cp)
    got = sorted((r.sid, r.fire_ms - BASE_MS) for r in spark.read.parquet(out).collect())
    assert got == [("s1", 5000), ("s2", 6000)]


def test_alerts_keep_order_and_rows_when_files_land_out_of_order(spark, tmp_path):
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    rows = [(1, 7, "kim", "women", at(1000)), (2, 7, "kim", "man", at(500)),   # the cancel lands before its arm
            (3, 1, "a", "man", at(2000)), (4, 2, "b", "man", at(2000)), (5, 3, "c", "man", at(2000))]
    closing = [(99, -1, "end", "women", at(10**9))]
    land(spark, [*([r] for r in rows), closing, closing], PERSON_EVENTS, folder)
    run(jobs.cancellable_alert(source(spark, PERSON_EVENTS, folder)).select("id", "fire_ms"), out, cp)
    got = sorted((r.id, r.fire_ms - BASE_MS) for r in spark.read.parquet(out).collect())
    assert got == [(1, 7000), (2, 7000), (3, 7000)]


def test_keys_that_share_a_state_keep_their_own_timers(spark, tmp_path, monkeypatch):
    """Far fewer calls of Python than keys; each key's alerts, also those of no key, are as in the batch job."""
    monkeypatch.setattr(state, "TIMER_GROUPS", 3)
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    rng = random.Random(5)
    ids = [None, *(2**60 + i for i in range(40))]   # not exact as floating-point numbers
    rows = [(i, rng.choice(ids), "kim", rng.choice(["man", "man", "women", "x"]), at(i * 150)) for i in range(600)]
    closing = [(999, -1, "end", "women", at(10**9))]
    land(spark, [rows[:200], rows[200:450], rows[450:], closing, closing], PERSON_EVENTS, folder)
    stream = jobs.cancellable_alert(source(spark, PERSON_EVENTS, folder))
    run(stream.select("id", "fire_ms", "message"), out, cp)
    batch = people_jobs.cancellable_alerts_from(spark.createDataFrame([r for r in rows if r[1] is not None], PERSON_EVENTS))
    found = spark.read.parquet(out)
    assert same(found.where("id is not null"), batch)
    alone = people_jobs.cancellable_alerts_from(spark.createDataFrame([(i, 0, *r) for i, k, *r in rows if k is None], PERSON_EVENTS))
    assert sorted(r.fire_ms for r in found.where("id is null").collect()) == sorted(r.fire_ms for r in alone.collect())
    states = spark.read.format("statestore").load(cp, batchId=1)
    assert 0 < states.count() <= 4


def test_live_timers_share_states(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "TIMER_GROUPS", 3)
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    land(spark, [[(i, i, "kim", "man", at(i)) for i in range(40)]], PERSON_EVENTS, folder)
    people = source(spark, PERSON_EVENTS, folder)
    query = jobs.start(jobs.cancellable_alert_live(people, delay_ms=10**8).select("id", "fire_ms"), out, cp)
    try:
        for _ in range(120):
            query.awaitTermination(0.5)
            states = [op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"]]
            if any(states):
                break
    finally:
        query.stop()
    assert 0 < max(states) <= 3


def test_elapsed_since_previous_carries_the_latest_time(spark, tmp_path):
    use_utc(spark)
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    rows = [(1, 1, "kim", "man", at(0)), (2, 1, "lee", "man", at(10)), (3, 2, "kim", "x", at(2000)),
            (3, 2, "kim", "x", at(2000)), (4, 2, "kim", None, at(7000))]
    land(spark, [rows[:2], rows[2:4], rows[4:]], PERSON_EVENTS, folder)
    keep(jobs.ELAPSED_SINCE_PREVIOUS, source(spark, PERSON_EVENTS, folder), out, cp)
    got = sorted((r.event_id, r.name, r.elapsed_ms) for r in jobs.ELAPSED_SINCE_PREVIOUS.read(spark, out).collect())
    assert got == [(3, "kim", 0), (3, "kim", 2000), (4, "kim", 5000)]


def test_a_table_stored_as_a_folder_streams(spark, tmp_path):
    from keyflow.sources.tables import read_table_stream
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    land(spark, [[(1, "s1", "1", "2", "ok", 10**16, 1, at(0))]], STATION_CALLS, str(tmp_path / "data" / "station_calls.parquet"))
    calls = read_table_stream(spark, str(tmp_path / "data"), "station_calls")
    run(calls.select("call_id"), out, cp)
    assert [r.call_id for r in spark.read.parquet(out).collect()] == [1]
    # A call time that no timestamp holds doesn't stop a window stream.
    run(jobs.longest_call_window(calls), f"{out}-windows", f"{cp}-windows")


def test_a_landed_table_streams_from_its_folder(spark, tmp_path):
    from keyflow.sources.tables import read_table_stream
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run(jobs.call_reports(read_table_stream(spark, data, "station_calls")), out, cp)
    batch = call_jobs.call_report(spark, data)
    assert same(spark.read.parquet(out), batch)


def test_every_call_is_in_a_window_or_listed_as_late(spark, tmp_path):
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    rng = random.Random(9)
    # One call per station, so that each of its windows shows it.
    calls = [(i, f"s{i}", "1", "2", "ok", BASE_MS + i * 700 - rng.choice([0, 0, 2000, 8000, 12_000, 30_000]), 5, at(i * 700)) for i in range(90)]
    closing = [(1000 + i, "end", "1", "2", "ok", BASE_MS + 10_000_000, 5, at(10_000_000)) for i in range(2)]
    batches = [calls[i:i + 15] for i in range(0, 90, 15)] + [[c] for c in closing]
    with jobs.one_watermark(spark):
        for part in (batches[:3], batches[3:]):
            land(spark, part, STATION_CALLS, folder)
            run(jobs.longest_call_window_and_late(source(spark, STATION_CALLS, folder)), out, cp)
    found = spark.read.parquet(out).where("sid != 'end'")
    windows = {r.call_id: r.n for r in found.where("not late").groupBy("call_id").agg(F.count("*").alias("n")).collect()}
    late = {r.call_id: r.windows_dropped for r in found.where("late").collect()}
    assert {i: windows.get(i, 0) + late.get(i, 0) for i in range(90)} == dict.fromkeys(range(90), 2)
    assert 2 in late.values() and 1 in late.values()
    assert found.where("late").count() == len(late)
