"""The bucketed ordered scans agree with a plain sequential model for any bucket size."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators.sequence import previous_value, running_count, session_starts, sessions

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot", ""]), st.integers(min_value=0, max_value=40)),
    min_size=1, max_size=60)


def model(rows, gap):
    """Sequential model: per key in (t, seq) order -> n, previous t, session start."""
    out = {}
    by_key = {}
    for seq, (key, t) in enumerate(rows):
        by_key.setdefault(key, []).append((t, seq))
    for key, items in by_key.items():
        items.sort()
        prev, start = None, None
        for n, (t, seq) in enumerate(items, 1):
            if prev is None or t - prev > gap:
                start = t
            out[seq] = (n, prev, start)
            prev = t
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bucket=st.integers(min_value=1, max_value=15), gap=st.integers(min_value=0, max_value=6))
def test_scans_match_the_sequential_model(spark, rows, bucket, gap):
    df = spark.createDataFrame([(seq, k, t) for seq, (k, t) in enumerate(rows)], "seq long, k string, t long")
    df = df.withColumn("_b", F.floor(F.col("t") / bucket))
    order = [F.col("t"), F.col("seq")]
    counted = {r.seq: r.n for r in running_count(df, ["k"], order, "_b").collect()}
    prev = {r.seq: r.p for r in previous_value(df, ["k"], order, "_b", "t", "p").collect()}
    starts = {r.seq: r.s for r in session_starts(df, ["k"], "t", gap, "_b", order=order, name="s").collect()}
    want = model(rows, gap)
    assert counted == {s: v[0] for s, v in want.items()}
    assert prev == {s: v[1] for s, v in want.items()}
    assert starts == {s: v[2] for s, v in want.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bucket=st.integers(min_value=1, max_value=15))
def test_sessions_do_not_depend_on_bucket_size(spark, rows, bucket):
    df = spark.createDataFrame(rows, "k string, t long")
    got = sorted(tuple(r) for r in sessions(df, ["k"], "t", 3, bucket_ms=bucket).collect())
    ref = sorted(tuple(r) for r in sessions(df, ["k"], "t", 3, bucket_ms=10**9).collect())
    assert got == ref
    assert sum(r[3] for r in got) == len(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "b"]), st.integers(min_value=0, max_value=6)),
                     min_size=1, max_size=50),
       max_rows=st.integers(min_value=1, max_value=4), gap=st.integers(min_value=0, max_value=3))
def test_heavy_buckets_are_split_without_changing_results(spark, rows, max_rows, gap):
    from keyflow.operators.sequence import with_buckets
    df = spark.createDataFrame([(seq, k, t) for seq, (k, t) in enumerate(rows)], "seq long, k string, t long")
    # Wide buckets and a tiny row limit force the split into sub-ranges of time.
    b = with_buckets(df, ["k"], F.col("t"), 100, max_rows=max_rows)
    order = [F.col("t"), F.col("seq")]
    counted = {r.seq: r.n for r in running_count(b, ["k"], order, "_bucket").collect()}
    prev = {r.seq: r.p for r in previous_value(b, ["k"], order, "_bucket", "t", "p").collect()}
    starts = {r.seq: r.s for r in session_starts(b, ["k"], "t", gap, "_bucket", order=order, name="s").collect()}
    want = model(rows, gap)
    assert counted == {s: v[0] for s, v in want.items()}
    assert prev == {s: v[1] for s, v in want.items()}
    assert starts == {s: v[2] for s, v in want.items()}
