"""Calls in progress at once and exact quantiles, against plain counting, with busy keys cut up."""

import random
from collections import Counter

import pytest

from keyflow.operators.overlaps import interval_end, overlap_counts, peak_overlap
from keyflow.operators.quantiles import exact_quantile
from keyflow.operators.sequence import DEFAULT_MAX_BUCKET_ROWS
from keyflow.plans import calls
from keyflow.sources.tables import STATION_CALLS

SCHEMA = "id long, key string, s long, d long"


@pytest.fixture(scope="module")
def intervals(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("aaaab"), rng.choice([rng.randrange(30), rng.randrange(20) * 3_600_000]) * 1000, rng.randint(1, 9)) for i in range(300)]
    rows += [(900, "c", 0, 10), (901, "c", 4000, 6), (902, "c", 10000, 5), (903, "d", 5, 2 ** 62), (904, "d", 2 ** 62, 1)]
    return rows, spark.createDataFrame(rows, SCHEMA).withColumn("e", interval_end("s", "d")).cache()


@pytest.mark.parametrize("max_rows", [3, DEFAULT_MAX_BUCKET_ROWS])
def test_peaks(spark, intervals, max_rows):
    rows, frame = intervals
    want = {}
    for key in "abcd":
        own = [(s, s + d * 1000) for _, k, s, d in rows if k == key]
        want[key] = max((sum(a <= t < b for a, b in own), -t) for t, _ in own)
    got = {r.key: (r.peak, -r.peak_at) for r in peak_overlap(frame, "key", "s", "e", max_rows).collect()}
    assert got == want and got["c"] == (2, -4000)


@pytest.mark.parametrize("max_rows", [3, DEFAULT_MAX_BUCKET_ROWS])
def test_overlaps(spark, intervals, max_rows):
    rows, frame = intervals
    want = {i: sum(k == k2 and s < s2 + d2 * 1000 and s2 < s + d * 1000 for _, k2, s2, d2 in rows) for i, k, s, d in rows}
    assert {r.id: r.n for r in overlap_counts(frame, ["key"], "id", "s", "e", max_rows=max_rows).collect()} == want


@pytest.mark.parametrize("max_rows", [3, DEFAULT_MAX_BUCKET_ROWS])
def test_overlaps_of_others(spark, max_rows):
    """Intervals without an id or place count for others; those without a key count for none."""
    rng = random.Random(7)
    rows = [(i, rng.choice("aaab"), rng.choice("xyz"), rng.randrange(40) * 400_000, rng.randint(1, 4000)) for i in range(200)]
    rows += [(500, "b", None, 0, 9000), (None, "b", "x", 0, 9000), (501, None, "x", 0, 9000), (502, None, "y", 0, 9000),
             (503, "b", "x", None, 5), (504, "c", "x", 0, 10), (505, "c", "y", 10_000, 10)]
    frame = spark.createDataFrame(rows, "id long, key string, place string, s long, d long").withColumn("e", interval_end("s", "d"))
    # Without a start it has been in progress since ever, and goes on.
    spans = [(i, k, p, -1 if s is None else s, 2 ** 62 if s is None else s + d * 1000) for i, k, p, s, d in rows]
    want = {i: sum(k == k2 and p != p2 and s < e2 and s2 < e for _, k2, p2, s2, e2 in spans)
            for i, k, p, s, e in spans if None not in (i, k, p)}
    found = overlap_counts(frame, ["key"], "id", "s", "e", max_rows=max_rows, apart="place").collect()
    assert len(found) == len(want) and {r.id: r.n for r in found} == want
    assert want[503] > 0 and want[504] == want[505] == 0


def test_quantiles(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice([rng.randrange(10), rng.randrange(5000), 7])) for k in "abc" for _ in range(rng.randint(90, 400))] + [("one", 5)]
    got = {r.k: r.q for r in exact_quantile(spark.createDataFrame(rows, "k string, v long"), "k", "v", 99, "q", width=10).collect()}
    sizes = Counter(k for k, _ in rows)
    want = {k: min(v for j, v in rows if j == k and 100 * sum(x <= v for i, x in rows if i == k) >= 99 * n) for k, n in sizes.items()}
    assert got == want


def test_more_calls_take_more_tasks(spark, tmp_path, monkeypatch):
    """Tasks hold a bounded number of calls each; copies still count once."""
    monkeypatch.setattr(calls, "TASK_CALLS", 10)
    rows = [(i, f"s{i % 2}", "1", "2", "ok", i * 1000, 20, None) for i in range(600)]
    spark.createDataFrame(rows + rows[:50], STATION_CALLS).write.parquet(str(tmp_path / "station_calls.parquet"))
    assert calls._lasting_calls(spark, str(tmp_path), "sid").rdd.getNumPartitions() == 66
    # Of each station a call starts every 2 s and takes 20 s.
    assert sorted(calls.station_peak_calls(spark, str(tmp_path)).collect()) == [("s0", 10, 18_000), ("s1", 10, 19_000)]


def test_calls_of_cloned_numbers_move_twice(spark, tmp_path):
    """Once to drop copies, once to their number."""
    rows = [(i, f"s{i % 2}", f"n{i % 5}", "2", None, i * 1000, 11, None) for i in range(100)]
    spark.createDataFrame(rows + rows[:20], STATION_CALLS).write.parquet(str(tmp_path / "station_calls.parquet"))
    clones = calls.cloned_number_calls(spark, str(tmp_path))
    # A number calls every 5 s, from either station in turn, for 11 s.
    want = {i: (i >= 5) + (i < 95) for i in range(100)}
    found = clones.collect()
    assert len(found) == 100 and {r.call_id: r.n_clashes for r in found} == want
    final = clones._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 2
