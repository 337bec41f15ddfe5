"""Tables that streams keep in parts: totals, histories in any order of landing, retries."""

import datetime as dt
import random

import pytest

from keyflow.sources.parts import PART, PartTables, read_parts
from keyflow.sources.tables import PERSON_EVENTS
from keyflow.streaming import history
from keyflow.streaming.merged import MergedJob, by_key, largest, summed

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_parts_change_in_one_step_and_old_folders_go(spark, tmp_path):
    path = str(tmp_path / "t")
    store = PartTables(spark, path)
    rows = lambda *r: spark.createDataFrame(list(r), f"k string, n long, {PART} string")
    assert store.read("a") is None
    with pytest.raises(ValueError):
        read_parts(spark, path, "a")
    assert store.publish(0, {"a": rows(("x", 1, "p"), ("y", 1, "q"))})
    assert not store.publish(0, {"a": rows(("x", 9, "p"))})
    for n in range(2, 7):
        store.publish(n, {"a": rows(("x", n, "p"))}, {"b": rows(("z", n, "r"))})
    assert sorted(map(tuple, read_parts(spark, path, "a").collect())) == [("x", 6), ("y", 1)]
    assert read_parts(spark, path, "b").count() == 5
    assert [r.n for r in store.read("a", ["p", "none"]).collect()] == [6]
    # Two versions at most keep their replaced folders.
    assert len(list((tmp_path / "t").glob("a-*/part=p"))) <= 3 and len(list((tmp_path / "t" / "_versions").glob("*.json"))) <= 3


def test_merged_tables_have_one_row_per_group(spark, tmp_path):
    count = lambda rows: rows.groupBy("key").count().withColumnRenamed("count", "n")
    longest = lambda rows: largest(["key"], ["n"])(rows)
    jobs = {"sum": MergedJob(count, summed(["key"]), lambda: by_key("key")), "max": MergedJob(longest, longest, lambda: by_key("key"))}
    for name, job in jobs.items():
        path = str(tmp_path / name)
        write = job.writer(path)
        for i, batch in enumerate([[("a", 1), ("a", 2), ("b", 5), ("", 1)], [("a", 7), (None, 1)], [("b", 2)]]):
            rows = spark.createDataFrame(batch, "key string, n long")
            write(rows, i)
            write(rows, i)
        job.writer(path)(rows, 2)      # retried by a new process
        want = {"sum": {("", 1), ("a", 3), ("b", 2), (None, 1)}, "max": {("", 1), ("a", 7), ("b", 5), (None, 1)}}[name]
        got = [(r.key, r.n) for r in job.read(spark, path).collect()]
        assert len(got) == 4 and set(got) == want


@pytest.mark.parametrize("seed", range(3))
def test_history_equals_the_batch_job_for_any_order_of_landing(spark, tmp_path, seed, monkeypatch):
    monkeypatch.setattr(history, "MOST_FOLDERS", 2)
    rng, path = random.Random(seed), str(tmp_path / "t")
    rows = [(i, 1, rng.choice(["kim", "kim", "lee", "ann ", f"n{i}"]), None, T0 + dt.timedelta(seconds=rng.choice([i, i, i // 3, 40 * i])))
            for i in range(60)]
    rows += rng.sample(rows, 5)
    landed = sorted(rows, key=lambda r: r[4]) if seed == 0 else rng.sample(rows, len(rows))
    cuts = sorted(rng.sample(range(1, len(rows)), 3))
    write = history.keep_history(path, "name", ["received_at", "event_id"], buckets=3, slice_ms=60_000)
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        batch = spark.createDataFrame(landed[a:b], PERSON_EVENTS).select("event_id", "name", "received_at")
        write(batch, i)
    history.keep_history(path, "name", ["received_at", "event_id"], buckets=3, slice_ms=60_000)(batch, i)   # a retry
    found = history.events(spark, path)
    later = found.where("n > 1").select("event_id", "name", found.t - found.prev_ms, found.t - found.first_ms)
    first, previous, seen = [], [], {}
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        t = round((r[4] - T0).total_seconds() * 1000)
        times = seen.setdefault(r[2], [])
        if times:
            first.append((r[0], r[2], t - times[0]))
            previous.append((r[0], r[2], t - times[-1]))
        times.append(t)
    assert found.count() == len(rows)
    assert sorted((r[0], r[1], r[2]) for r in later.collect()) == sorted(previous)
    assert sorted((r[0], r[1], r[3]) for r in later.collect()) == sorted(first)
    assert {r.name: r.n for r in history.keys(spark, path).collect()} == {name: len(times) for name, times in seen.items()}
