"""Operators on small made-up frames, including the edge cases of each rule."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.functions import messages
from keyflow.operators import counts, enrich, reports, routing, timers, windows
from keyflow.operators.intervals import since_first, since_previous
from keyflow.operators.sequence import previous_value, running_count, sessions
from keyflow.plans import calls as call_jobs
from keyflow.plans import feeds
from keyflow.session import use_utc
from keyflow.sources.tables import ADDRESSES, STATION_CALLS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def call(call_id, sid="s1", out="100", callee="200", kind="ok", time=0, duration=10, arrival=None):
    return (call_id, sid, out, callee, kind, time, duration, at(call_id if arrival is None else arrival))


def test_call_report_message(spark):
    use_utc(spark)
    df = spark.createDataFrame([call(1, time=1704067200000, duration=65), call(2, callee="n"),
                                call(3, callee="N"), call(4, duration=None)], STATION_CALLS)
    rows = {r.call_id: r for r in reports.call_reports(df).collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1].message == ("主叫号码:100,被叫号码:200,呼叫起始时 间:2024-01-01 00:00:00,"
                               "呼叫结束时间:2024-01-01 00:01:05")
    assert rows[1].end_ms == 1704067265000


def test_person_description_and_birthday(spark):
    use_utc(spark)
    df = spark.createDataFrame([(1, "kim", "man", 1704067200123), (2, "lee", None, -1)],
                               "id long, name string, sex string, ms long")
    out = df.select(messages.person_description("id", "name", "sex").alias("d"),
                    messages.birthday_report("name", "ms").alias("b")).collect()
    assert out[0].d == "id:1名字:kim性别:man"
    assert out[0].b == "名字:kim生日：2024 年 01 月 01日 00:00:00"
    assert out[1].d == "id:2名字:lee性别:null"
    assert out[1].b == "名字:lee生日：1969 年 12 月 31日 23:59:59"


def test_window_report_and_tie_rule(spark):
    use_utc(spark)
    # Durations 10, 30, 30 in arrival order: the later of the tied calls wins.
    df = spark.createDataFrame([call(1, time=101000, duration=10), call(2, time=102000, duration=30),
                                call(3, time=103000, duration=30)], STATION_CALLS)
    out = {r.window_start: r for r in call_jobs.longest_call_window_from(df).collect()}
    assert sorted(out) == [95000, 100000]
    assert out[100000].call_id == 3 and out[95000].call_id == 3
    single = spark.createDataFrame([call(1, time=101000, duration=10)], STATION_CALLS)
    first = {r.window_start: r.message for r in call_jobs.longest_call_window_from(single).collect()}
    assert first[95000] == "窗口范围是： 95000----105000\n通话日志:StationLog(s1,100,200,ok,101000,10)"


def test_tumbling_sliding_and_session_windows(spark):
    use_utc(spark)
    df = spark.createDataFrame([("w", t) for t in (0, 4999, 5000)], "word string, t long")
    df = df.withColumn("ts", F.timestamp_millis("t"))
    tumbling = {(r.window_start, r.window_end): r.n for r in windows.windowed_counts(df, ["word"], "ts", 5000).collect()}
    assert tumbling == {(0, 5000): 2, (5000, 10000): 1}
    df2 = spark.createDataFrame([("w", t) for t in (0, 2000, 3000, 5000)], "word string, t long")
    df2 = df2.withColumn("ts", F.timestamp_millis("t"))
    sliding = {r.window_start: r.n for r in windows.windowed_counts(df2, ["word"], "ts", 5000, 3000).collect()}
    assert sliding == {-3000: 1, 0: 3, 3000: 2}
    df3 = spark.createDataFrame([("w", t) for t in (0, 3000, 6001)], "word string, t long")
    got = {(r.session_start, r.session_end): r.n for r in sessions(df3, ["word"], "t", 3000).collect()}
    assert got == {(0, 6000): 2, (6001, 9001): 1}


def test_running_counts_and_alerts(spark):
    df = spark.createDataFrame([(i, w, i * 1000) for i, w in enumerate("a b a b a".split())],
                               "seq long, word string, t long")
    got = running_counts_of(df)
    assert got == [(0, "a", 1), (1, "b", 1), (2, "a", 2), (3, "b", 2), (4, "a", 3)]
    logins = spark.createDataFrame([(i, "jack", at(i)) for i in range(5)] + [(10 + i, "ann", at(i)) for i in range(3)],
                                   "login_id long, state string, received_at timestamp")
    counted = counts.arrival_running_counts(logins, "state", ["login_id"])
    alerts = counts.threshold_alerts(counted).collect()
    assert sorted((r.state, r.n, r.message) for r in alerts) == [("jack", 4, "账号：jack违规"),
                                                                  ("jack", 5, "账号：jack违规")]


def running_counts_of(df, bucket_ms=2000):
    b = df.withColumn("_b", F.floor(F.col("t") / bucket_ms))
    out = running_count(b, ["word"], [F.col("t"), F.col("seq")], "_b")
    return sorted((r.seq, r.word, r.n) for r in out.collect())


def test_scans_cross_bucket_boundaries(spark):
    # One hot key spread over many buckets, with an empty bucket in between.
    times = [0, 1, 999, 1000, 1001, 5000, 5001, 9999]
    df = spark.createDataFrame([(i, "hot", t) for i, t in enumerate(times)], "seq long, word string, t long")
    b = df.withColumn("_b", F.floor(F.col("t") / 1000))
    counted = running_count(b, ["word"], ["t", "seq"], "_b")
    assert sorted((r.t, r.n) for r in counted.collect()) == [(t, i + 1) for i, t in enumerate(times)]
    prev = previous_value(b, ["word"], ["t", "seq"], "_b", "t", "p")
    assert sorted((r.t, r.p) for r in prev.collect()) == list(zip(times, [None] + times[:-1]))


def test_elapsed_since_first_and_previous(spark):
    df = spark.createDataFrame([(1, "kim", 0), (2, "kim", 2000), (3, "kim", 7000), (3, "kim", 7000), (4, "lee", 5)],
                               "event_id long, name string, t long")
    df = df.withColumn("received_at", F.timestamp_millis("t"))
    first = sorted((r.event_id, r.t - r.first_ms) for r in since_first(df, "name", "t", ["received_at", "event_id"]).collect())
    assert first == [(2, 2000), (3, 7000), (3, 7000)]
    prev = sorted((r.event_id, r.t - r.prev_ms) for r in
                  since_previous(df, "name", "t", [F.col("received_at"), F.col("event_id")], bucket_ms=3000).collect())
    assert prev == [(2, 2000), (3, 0), (3, 5000)]
    dup_first = spark.createDataFrame([(1, "kim", 0), (1, "kim", 0), (2, "kim", 10)], "event_id long, name string, t long")
    dup_first = dup_first.withColumn("received_at", F.timestamp_millis("t"))
    got = sorted((r.event_id, r.t - r.first_ms) for r in
                 since_first(dup_first, "name", "t", ["received_at", "event_id"]).collect())
    assert got == [(1, 0), (2, 10)]


def test_delayed_notifications(spark):
    df = spark.createDataFrame([("s1", 0), ("s1", 0), ("s1", 1000)], "sid string, t long")
    got = sorted(r.fire_ms for r in timers.delayed_notifications(df, "sid", "t", 5000).collect())
    assert got == [5000, 6000]


ARM, CANCEL = timers.ARM, timers.CANCEL


def test_cancellable_timer_rules():
    cases = [
        ([(0, ARM)], [5000]),
        ([(0, CANCEL)], []),
        ([(0, ARM), (2000, CANCEL)], []),
        ([(0, ARM), (1000, ARM), (2000, CANCEL), (3000, CANCEL)], [5000]),
        ([(0, ARM), (4000, ARM), (6000, CANCEL)], [5000, 9000]),
        ([(0, ARM), (0, ARM)], [5000]),
        ([(0, ARM), (0, ARM), (1, CANCEL)], []),
        ([(0, ARM), (5000, CANCEL)], [5000]),
    ]
    for events, fired in cases:
        times = [t for t, _ in events]
        actions = [a for _, a in events]
        import numpy as np
        assert timers.fold_events(np.array(times), np.array(actions), 5000) == fired, events


def test_cancellable_alerts_on_spark_match_the_fold(spark):
    import random
    rng = random.Random(7)
    rows, seq = [], 0
    for key in range(6):
        t = 0
        for _ in range(rng.randint(1, 40)):
            t += rng.choice([0, 1, 700, 2500, 4999, 5000, 5001, 20000])
            rows.append((key, t, seq, rng.choice(["man", "women", "woman", None])))
            seq += 1
    df = spark.createDataFrame(rows, "id long, t long, seq long, sex string")
    df = df.withColumn("a", timers.action_column("sex"))
    got = sorted((r.id, r.fire_ms) for r in timers.cancellable_alerts(df, "id", "t", "seq", "a", 5000, bucket_ms=3000).collect())
    want = []
    for key in range(6):
        mine = sorted([r for r in rows if r[0] == key and r[3] in ("man", "women")], key=lambda r: (r[1], r[2]))
        import numpy as np
        fired = timers.fold_events(np.array([r[1] for r in mine], dtype="int64"),
                                   np.array([ARM if r[3] == "man" else CANCEL for r in mine]), 5000)
        want += [(key, f) for f in fired]
    assert got == sorted(want)


@pytest.mark.parametrize("warm_up", [0, 1, 12])
def test_busy_keys_are_folded_in_segments(spark, monkeypatch, warm_up):
    monkeypatch.setattr(timers, "WARM_UP_DELAYS", warm_up)
    rng = random.Random(8)
    # Key 0 arms and cancels in turn, so that each outcome hangs on one a delay earlier.
    events = [(0, 1000 * i, ARM if i % 2 == 0 else CANCEL) for i in range(40)]
    for key in (1, 2, 3):
        times = [0]
        while times[-1] < 40_000:
            times.append(times[-1] + rng.choice([0, 1, 300, 1500, 4999]))
        events += [(key, t, rng.choice([ARM, CANCEL])) for t in times]
    df = spark.createDataFrame([(*e, i) for i, e in enumerate(events)], "id long, t long, a int, seq long")
    got = sorted(tuple(r) for r in timers.cancellable_alerts(df, "id", "t", "seq", "a", 5000, bucket_ms=3000, segment_ms=7000).collect())
    want = []
    for key in range(4):
        own = [e for e in events if e[0] == key]
        want += [(key, f) for f in timers.fold_events(np.array([e[1] for e in own]), np.array([e[2] for e in own]), 5000)]
    assert got == sorted(want)


def test_address_lookup_rules(spark):
    events = spark.createDataFrame([(1, 1, "kim", "man"), (2, 2, "lee", "women"), (3, 3, "joe", None)],
                                   "event_id long, id long, name string, sex string")
    dim = spark.createDataFrame([(1, "West"), (1, "East"), (1, None), (2, None), (2, None)], ADDRESSES)
    snap = {r.id: (r.address, r.n_rows) for r in enrich.address_snapshot(dim).collect()}
    assert snap == {1: ("East", 3), 2: (None, 2)}
    out = enrich.described_with_address(enrich.lookup_address(events, enrich.address_snapshot(dim)))
    got = {r.event_id: (r.matched, r.address, r.message) for r in out.collect()}
    assert got == {1: (True, "East", "id:1名字:kim性别:man地址:East"),
                   2: (True, None, "id:2名字:lee性别:women地址:null"),
                   3: (False, None, "id:3名字:joe性别:null地址:")}


def test_routes_and_parity(spark):
    df = spark.createDataFrame([("women",), ("man",), ("woman",), ("Man",), (None,), ("",)], "sex string")
    assert [r[0] for r in df.select(routing.route_by_sex("sex")).collect()] == \
        ["main", "fu", "suTag", "suTag", "suTag", "suTag"]
    nums = spark.createDataFrame([(4,), (2,), (-3,), (0,), (-2,)], "v long")
    assert [r[0] for r in nums.select(routing.parity("v")).collect()] == ["偶数", "偶数", "奇数", "偶数", "偶数"]


def test_write_routes_one_folder_per_route(spark, tmp_path):
    df = spark.createDataFrame([(1, "women"), (2, "man"), (3, "x")], "id long, sex string")
    routing.write_routes(df.withColumn("route", routing.route_by_sex("sex")), "route", str(tmp_path / "out"))
    folders = sorted(p.name for p in (tmp_path / "out").iterdir() if p.name.startswith("route="))
    assert folders == ["route=fu", "route=main", "route=suTag"]


def test_export_line_round_trip(spark):
    from keyflow.operators import ingest
    df = spark.createDataFrame([call(1, time=-5, duration=-1), call(2, kind=None)], STATION_CALLS)
    exported = reports.export_lines(df)
    got = {r.call_id: r.line for r in exported.collect()}
    assert got == {1: "s1,100,200,ok,-5,-1", 2: "s1,100,200,null,0,10"}
    landed = exported.select(F.col("call_id").alias("line_id"), F.lit("calls_csv").alias("feed"),
                             F.lit(T0).alias("received_at"), "line")
    back = ingest.parse_feed(landed, "calls_csv").where("line_id = 1").first()
    assert (back.sid, back.call_out, back.call_in, back.call_type, back.call_time, back.duration) == \
        ("s1", "100", "200", "ok", -5, -1)


def test_prefix_max_across_blocks(spark):
    from keyflow.operators.lateness import earlier_max
    values = [(0, 5), (1, 3), (2, 9), (3, 1), (7, 2), (8, 10), (20, 4)]
    df = spark.createDataFrame(values, "o long, v long")
    got = {r.o: r.m for r in earlier_max(df, "o", "v", "m", block=3).collect()}
    running, want = None, {}
    for o, v in values:
        want[o] = running
        running = v if running is None else max(running, v)
    assert got == want


def test_heavy_bucket_split_is_bounded(spark):
    from keyflow.operators.sequence import with_buckets
    # One key with 40 rows inside one wide bucket and a limit of 10 rows per group.
    df = spark.createDataFrame([("hot", t) for t in range(40)] + [("cold", 5)], "k string, t long")
    b = with_buckets(df, ["k"], F.col("t"), 1000, max_rows=10)
    groups = {(r.k, r._bucket.coarse, r._bucket.fine) for r in b.collect()}
    hot = [g for g in groups if g[0] == "hot"]
    assert 4 <= len(hot) <= 2 * 4            # split, into at most 2 * ceil(40 / 10) parts
    assert ("cold", 0, None) in groups        # a light group is left whole
    sizes = b.groupBy("k", "_bucket").count().collect()
    assert max(r["count"] for r in sizes) <= 10


def test_batch_ingest_writes_typed_rows_and_quarantine(spark, tmp_path):
    import os
    from keyflow.cli import run_table_job
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run_table_job(spark, "ingest_logins", data, str(tmp_path / "typed"), quarantine=str(tmp_path / "bad"))
    typed = spark.read.parquet(str(tmp_path / "typed")).count()
    bad = spark.read.parquet(str(tmp_path / "bad")).count()
    lines = spark.read.parquet(f"{data}/raw_lines.parquet").where("feed = 'logins'").count()
    assert typed + bad == lines and bad > 0


def test_windows_hold_any_64_bit_time(spark):
    time = 9_999_999_999_999_999
    lines = spark.createDataFrame([(1, "calls_csv", None, f"s1,1,2,ok,{time},5"), (2, "calls_csv", None, "s1,1,2,ok,-1,5")],
                                  "line_id long, feed string, received_at timestamp, line string")
    got = sorted((r.line_id, r.window_start) for r in feeds.longest_call_window_lines_from(lines).collect())
    assert got == [(1, time - 9_999), (1, time - 4_999), (2, -10_000), (2, -5_000)]
