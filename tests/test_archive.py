"""The call archive: copies in later batches, late calls and retries."""

import datetime as dt

from pyspark.sql import functions as F

from keyflow.sources.parts import PartTables
from keyflow.sources.tables import STATION_CALLS
from keyflow.streaming import archive

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DAY = 86_400_000
START = int(T0.timestamp() * 1000)


def test_each_call_is_archived_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "MOST_FOLDERS", 1)
    path = str(tmp_path / "t")
    call = lambda i, out, ms, hour=0: (i, "s ", out, "n", None, START + ms, -1, T0 + dt.timedelta(hours=hour))
    batches = [[call(1, "a", 0), call(1, "a", 0), call(2, "a", DAY - 1)], [call(2, "a", DAY - 1), call(3, "b", DAY)],
               [call(4, "a", 5, 9), call(1, "a", 0)], [call(5, "c", 2**62)], [call(6, "a", DAY - 1, 1), call(3, "b", DAY)]]
    for i, rows in enumerate(batches):
        archive.archive_calls(path)(spark.createDataFrame(rows, STATION_CALLS), i)
        archive.archive_calls(path)(spark.createDataFrame(rows, STATION_CALLS), i)
    got = archive.archived_calls(spark, path).orderBy("call_id").collect()
    assert [r.call_id for r in got] == [1, 2, 3, 4, 5, 6]
    assert [r.call_day and r.call_day.day for r in got] == [2, 2, 3, 2, None, 2]
    assert (got[0].sid, got[0].call_type, got[0].duration) == ("s ", None, -1)
    numbers = {r.number: (r.n_calls, r.call_id) for r in archive.numbers_last_seen(spark, path).collect()}
    assert numbers == {"a": (4, 6), "b": (1, 3), "c": (1, 5)}      # of equal times the later arrival is the newest


def test_calls_of_a_batch_are_computed_once(spark, tmp_path):
    """Also those of a later batch, which are compared with what is stored."""
    path, seen = str(tmp_path / "t"), spark.sparkContext.accumulator(0)

    def station(sid):
        seen.add(1)
        return sid

    for i in range(2):
        rows = [(40 * i + n, "s", f"n{n % 7}", "n", None, START + n, 1, T0) for n in range(50)]
        batch = spark.createDataFrame(rows, STATION_CALLS)
        archive.archive_calls(path)(batch.withColumn("sid", F.udf(station)("sid")), i)
    assert seen.value == 100
    assert archive.archived_calls(spark, path).count() == 90
    assert sum(r.n_calls for r in archive.numbers_last_seen(spark, path).collect()) == 90


def test_batches_without_new_calls(spark, tmp_path):
    path, call = str(tmp_path / "t"), (1, None, None, None, None, None, None, None)
    for i, rows in enumerate([[], [call], [call], []]):
        archive.archive_calls(path)(spark.createDataFrame(rows, STATION_CALLS), i)
    assert archive.archived_calls(spark, path).collect() == [(*call, None)]
    assert archive.numbers_last_seen(spark, path).collect() == [(None, 1, 1, None, None)]


def test_new_calls_are_read_once_for_the_numbers(spark, tmp_path, monkeypatch):
    path, seen, read = str(tmp_path / "t"), spark.sparkContext.accumulator(0), PartTables.read_written

    def number(call_out):
        seen.add(1)
        return call_out

    monkeypatch.setattr(PartTables, "read_written", lambda *a: read(*a).withColumn("call_out", F.udf(number)("call_out")))
    batches = [range(50), range(40, 90), range(90)]     # the last has copies only
    for i, ids in enumerate(batches):
        rows = [(n, "s", f"n{n % 7}", "n", None, START + n, 1, T0) for n in ids]
        archive.archive_calls(path)(spark.createDataFrame(rows, STATION_CALLS), i)
        if i == 1:
            kept = PartTables(spark, path).version().parts[archive.NUMBERS]
    assert seen.value == 90
    assert PartTables(spark, path).version().parts[archive.NUMBERS] == kept
    assert sum(r.n_calls for r in archive.numbers_last_seen(spark, path).collect()) == 90
