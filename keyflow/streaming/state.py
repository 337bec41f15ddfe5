"""Per-key state for streams, kept by Spark's state store between micro-batches.

Each function takes a streaming frame and returns one. The state of a key is
small (a flag, a set of pending deadlines); it is checkpointed with the query and
restored after a restart, so timers carry across micro-batches and stops. Within a
micro-batch a key's rows are sorted before they are folded into the state.

Spark calls Python once per group with state, which takes longer than to handle the few
events that most keys have in a micro-batch. Timers are therefore grouped by a hash of
their key, and one state holds those of all keys in a group.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from keyflow.operators.timers import CancellableTimer

#: Groups that share a state with timers; a checkpoint holds for one number of them.
TIMER_GROUPS = 1024


def _rows(pdfs) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()


def sent_once(df: DataFrame, key: str, time_ms: str) -> DataFrame:
    """Each distinct ``key, time_ms`` once, when the watermark has passed its time.

    ``df`` must carry a watermark on a column that is null in its rows, as for
    :func:`cancellable_alerts`. What was sent stays in state, one flag per pair, so that a
    row that comes at any later time neither gets lost nor repeats it.
    """
    out = StructType([df.schema[key], df.schema[time_ms]])

    def send(pair, pdfs, state):
        for _ in pdfs:
            pass
        if state.exists and state.get[0]:
            return
        due, watermark = int(pair[1]), max(state.getCurrentWatermarkMs(), 0)
        state.update((due < watermark,))
        if due < watermark:
            yield pd.DataFrame({key: [pair[0]], time_ms: [due]})
        else:
            state.setTimeoutTimestamp(max(due, watermark + 1))

    return df.groupBy(key, time_ms).applyInPandasWithState(
        send, out, "sent boolean", "append", GroupStateTimeout.EventTimeTimeout)


def behind_watermark(df: DataFrame, time_ms: str, row_id: str, name: str = "watermark_ms", tasks: int = 256) -> DataFrame:
    """Rows whose time is before the watermark of their micro-batch, with it as ``name``.

    ``df`` must carry a watermark. Rows are spread over ``tasks`` by ``row_id`` and nothing is kept for them;
    only a step with state is told the watermark.
    """
    spread = df.withColumn("_task", F.pmod(F.xxhash64(row_id), F.lit(tasks)))
    out = StructType([*df.schema.fields, StructField(name, LongType())])
    columns = df.columns

    def late(_, pdfs, state):
        watermark = max(state.getCurrentWatermarkMs(), 0)
        for pdf in pdfs:
            yield pdf.loc[pdf[time_ms] < watermark, columns].assign(**{name: watermark})

    return spread.groupBy("_task").applyInPandasWithState(late, out, "none boolean", "append", GroupStateTimeout.NoTimeout)


def _timer_groups(df: DataFrame, key: str) -> DataFrame:
    """Add ``_group``. Null keys have one of their own, since pandas has no whole numbers beside nulls."""
    return df.withColumn("_group", F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(TIMER_GROUPS))))


def _keys(rows: pd.DataFrame, key: str) -> list:
    return rows[key].astype(object).where(rows[key].notna(), None).tolist()


class GroupTimers:
    """The cancellable timers of a group of keys, with the firings so far."""

    def __init__(self, delay_ms: int, keys: Iterable = (), pending: Iterable = (), slots: Iterable = ()):
        self.delay_ms = delay_ms
        self.timers = {k: CancellableTimer(delay_ms, p, s) for k, p, s in zip(keys, pending, slots)}
        self.fired: list[tuple] = []

    @staticmethod
    def schema(df: DataFrame, key: str) -> str:
        return f"keys array<{df.schema[key].dataType.simpleString()}>, pending array<array<long>>, slots array<long>"

    def handle(self, key, t: int, action: int) -> None:
        timer = self.timers.get(key)
        if timer is None:
            timer = self.timers[key] = CancellableTimer(self.delay_ms)
        self.fired += [(key, f) for f in timer.handle(t, action)]

    def advance(self, t: int) -> None:
        """Fire what is due by ``t``, and forget the keys that have nothing pending."""
        for key, timer in self.timers.items():
            self.fired += [(key, f) for f in timer.advance(t)]
        self.timers = {k: timer for k, timer in self.timers.items() if timer.pending}

    def next_deadline(self) -> int | None:
        return min((min(timer.pending) for timer in self.timers.values()), default=None)

    def state(self) -> tuple[list, list, list]:
        timers = self.timers.values()
        return list(self.timers), [sorted(timer.pending) for timer in timers], [timer.slot for timer in timers]

    def firings(self, key: str) -> Iterable[pd.DataFrame]:
        if self.fired:
            keys, times = zip(*self.fired)
            yield pd.DataFrame({key: list(keys), "fire_ms": np.asarray(times, dtype="int64")})


def cancellable_alerts(df: DataFrame, key: str, time_ms: str, seq: str, action: str,
                       delay_ms: int) -> DataFrame:
    """Firings ``key, fire_ms`` of the cancellable timer on an event-time stream.

    ``df`` must carry a watermark, on a column that is null in its rows: Spark would
    drop those at or behind the watermark before they get here. Events stay in state until
    the watermark has passed them and are then handled in order of time and ``seq``;
    one that comes later still is handled at once. A timeout wakes a group of keys for its
    next event or deadline even when it sees no further rows.
    """
    key_type = df.schema[key].dataType
    out = StructType([StructField(key, key_type), StructField("fire_ms", LongType())])

    def fold(_, pdfs, state):
        keys, pending, slots, *held = state.get if state.exists else [()] * 7
        timers = GroupTimers(delay_ms, keys, pending, slots)
        events = list(zip(*held))
        rows = _rows(pdfs)
        if not rows.empty:
            rows = rows.dropna(subset=[time_ms])
            events += zip(*(rows[c].tolist() for c in (time_ms, seq, action)), _keys(rows, key))
        events.sort()
        watermark = max(state.getCurrentWatermarkMs(), 0)
        for t, _, a, k in events:
            if t < watermark:
                timers.handle(k, int(t), int(a))
        timers.advance(watermark)
        events = [e for e in events if e[0] >= watermark]
        due = [t for t in (timers.next_deadline(), events[0][0] if events else None) if t is not None]
        if due:
            held = [[int(e[i]) for e in events] for i in range(3)]
            state.update((*timers.state(), *held, [e[3] for e in events]))
            state.setTimeoutTimestamp(max(int(min(due)), watermark + 1))
        elif state.exists:
            state.remove()
        yield from timers.firings(key)

    held = f"times array<long>, seqs array<long>, actions array<long>, held array<{key_type.simpleString()}>"
    return _timer_groups(df, key).groupBy("_group").applyInPandasWithState(
        fold, out, f"{GroupTimers.schema(df, key)}, {held}", "append", GroupStateTimeout.EventTimeTimeout)


def cancellable_alerts_live(df: DataFrame, key: str, time_ms: str, seq: str, action: str,
                            delay_ms: int) -> DataFrame:
    """Firings of the cancellable timer on the wall clock (processing time).

    Events are stamped on arrival (``time_ms``); a processing-time timeout wakes
    a group of keys when its earliest deadline passes, so alerts fire while no events
    arrive.
    """
    key_type = df.schema[key].dataType
    out = StructType([StructField(key, key_type), StructField("fire_ms", LongType())])

    def fold(_, pdfs, state):
        timers = GroupTimers(delay_ms, *(state.get if state.exists else ()))
        rows = _rows(pdfs)
        if not rows.empty:
            rows = rows.sort_values([time_ms, seq], kind="stable")
            for k, t, a in zip(_keys(rows, key), rows[time_ms].tolist(), rows[action].tolist()):
                timers.handle(k, int(t), int(a))
        now = state.getCurrentProcessingTimeMs()
        timers.advance(now)
        due = timers.next_deadline()
        if due is not None:
            state.update(timers.state())
            state.setTimeoutDuration(max(1, due - now))
        elif state.exists:
            state.remove()
        yield from timers.firings(key)

    return _timer_groups(df, key).groupBy("_group").applyInPandasWithState(
        fold, out, GroupTimers.schema(df, key), "append", GroupStateTimeout.ProcessingTimeTimeout)
