"""Runs of rows along time, with busy keys cut into many buckets, and the health of feeds."""

import datetime as dt
import random
from itertools import groupby
from statistics import median_low

import pytest

from keyflow.operators.sequence import DEFAULT_MAX_BUCKET_ROWS
from keyflow.plans.calls import station_moves_from, station_outages_from
from keyflow.plans.feeds import feed_health_from
from keyflow.plans.people import person_history_from

HOUR = 3_600_000
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
CUTS = pytest.mark.parametrize("max_rows", [4, DEFAULT_MAX_BUCKET_ROWS])


@pytest.fixture(scope="module")
def made_up_calls(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "b"]), rng.choice("123"), rng.choice(["ok", "fail", "busy", "barring", "fail", None, "OK"]),
             rng.randrange(40) * rng.choice([1, HOUR // 4])) for i in range(400)]
    rows += rng.sample(rows, 40)
    return sorted(set(rows), key=lambda r: (r[4], r[0])), spark.createDataFrame(
        rows, "call_id long, sid string, call_out string, call_type string, call_time long").cache()


@CUTS
def test_outages(made_up_calls, max_rows):
    rows, frame = made_up_calls
    want = set()
    for sid in "ab":
        runs = [(ok, list(run)) for ok, run in groupby(
            (r for r in rows if r[1] == sid and r[3] in ("ok", "fail", "busy", "barring")), lambda r: r[3] == "ok")]
        for (ok, run), (_, after) in zip(runs, [*runs[1:], (True, [[None] * 5])]):
            if not ok and len(run) > 3:
                want.add((sid, run[0][0], run[0][4], after[0][4], len(run), len({r[2] for r in run})))
    got = [tuple(r) for r in station_outages_from(frame, max_rows).collect()]
    assert len(got) == len(want) > 5 and set(got) == want


@CUTS
def test_moves(made_up_calls, max_rows):
    rows, frame = made_up_calls
    ways = {}
    for caller in "123":
        own = [r for r in rows if r[2] == caller]
        for a, b in zip(own, own[1:]):
            if a[1] != b[1]:
                ways.setdefault((a[1], b[1]), []).append((caller, b[4] - a[4]))
    want = {(*way, len(m), len({c for c, _ in m}), median_low(g for _, g in m)) for way, m in ways.items()}
    assert {tuple(r) for r in station_moves_from(frame, max_rows).collect()} == want


@CUTS
def test_versions_of_a_record(spark, max_rows):
    rng = random.Random(6)
    rows = [(i, rng.choice([1, 1, 2]), rng.choice(["x", "x", "X", None]), rng.choice(["man", "man", ""]),
             START + dt.timedelta(microseconds=rng.randrange(60) * rng.choice([1, 700_000]))) for i in range(300)]
    frame = spark.createDataFrame(rows + rows[:20], "event_id long, id long, name string, sex string, received_at timestamp")
    want = set()
    for key in (1, 2):
        own = sorted((r for r in rows if r[1] == key), key=lambda r: (r[4], r[0]))
        versions = [list(v) for _, v in groupby(own, lambda r: r[2:4])]
        ends = [v[0][4] for v in versions[1:]] + [None]
        want |= {(key, v[0][0], *v[0][2:5], end, len(v)) for v, end in zip(versions, ends)}
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    got = {(*r[:4], utc(r.valid_from), utc(r.valid_to), r.n_events) for r in person_history_from(frame, max_rows).collect()}
    assert got == want


def test_feed_health(spark):
    at = lambda ms: START + dt.timedelta(milliseconds=ms, microseconds=999)
    lines = [("people", "1 a man", 0), ("people", "x a man", 500), ("people", "1 a", HOUR + 700), ("people", "2 b women", HOUR + 900),
             ("people", "2 b women", HOUR + 900), ("words", "", 5), ("keyed", "a", 9), ("keyed", "a b", 9)]
    frame = spark.createDataFrame([(i, f, at(t), x) for i, (f, x, t) in enumerate(lines)],
                                  "line_id long, feed string, received_at timestamp, line string")
    first = int(START.timestamp() * 1000)
    got = sorted((r.feed, r.hour_start - first, r.n_lines, r.n_rejected, r.longest_gap_ms) for r in feed_health_from(frame).collect())
    assert got == [("keyed", 0, 2, 1, 0), ("people", 0, 2, 1, 500), ("people", HOUR, 3, 1, HOUR + 200), ("words", 0, 1, 0, None)]
