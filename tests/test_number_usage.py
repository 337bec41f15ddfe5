"""Usage per phone number, with the calls dealt to many tasks."""

from keyflow.plans import calls
from keyflow.sources.tables import STATION_CALLS


def test_usage_with_few_calls_in_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(calls, "TASK_CALLS", 10)
    rows = [(i, "s", "a", "b" if i % 2 else "n", "ok", i, 3, None) for i in range(600)]
    rows += [(900, "s", "b", "b", None, 0, None, None), (901, "s", "b", "c", "ok", 0, -5, None)]
    spark.createDataFrame(rows + rows[:48], STATION_CALLS).write.parquet(str(tmp_path / "station_calls.parquet"))
    assert calls._distinct_calls(spark, str(tmp_path), "call_out", "call_in").rdd.getNumPartitions() == 66
    found = {tuple(r) for r in calls.number_usage(spark, str(tmp_path)).collect()}
    assert found == {("a", 600, 0, 1800, 0, 1), ("b", 2, 301, 0, 900, 3), ("c", 0, 1, 0, 0, 1)}
