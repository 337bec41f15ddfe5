"""Delayed notifications and cancellable per-key timers.

A cancellable timer keeps, per key, a set of pending deadlines and one
remembered slot:

* before an event at ``t`` is handled, every pending deadline ``<= t`` fires,
  leaves the set and clears the slot (even when the slot holds a later one);
* an arm event adds ``t + delay`` to the set (equal deadlines are one timer)
  and remembers it in the slot;
* a cancel event removes the remembered deadline, if any, and clears the slot;
* after the last event every pending deadline fires.

Other events change nothing. When two consecutive acting events of a key are
``delay`` or more apart, every pending deadline has fired before the later
one, so the state is empty there. The batch job cuts each key's history at
such gaps and folds the pieces in parallel. A key that is never quiet for so long
makes one long piece. It is cut into segments of time, which are folded at once, each
from the state that the minute before it leads to. That is nearly always the true
state; segments that began in another one than their predecessor ended in are folded
again from there.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions import messages
from keyflow.operators.sequence import DEFAULT_BUCKET_MS, DEFAULT_MAX_BUCKET_ROWS, session_starts, with_buckets
from keyflow.session import run_folder

ARM = 1
CANCEL = 2

SEGMENT_MS = 600_000
#: How many delays before a segment the fold that guesses its first state begins.
WARM_UP_DELAYS = 12


def delayed_notifications(df: DataFrame, key: str, time_ms: str, delay_ms: int) -> DataFrame:
    """Distinct ``(key, fire_ms = time + delay)`` pairs; equal pairs fire once."""
    return df.select(key, (F.col(time_ms) + F.lit(delay_ms)).alias("fire_ms")).distinct()


class CancellableTimer:
    """The per-key state machine above, shared by the batch and streaming jobs."""

    __slots__ = ("delay_ms", "pending", "slot")

    def __init__(self, delay_ms: int, pending: Iterable[int] = (), slot: int | None = None):
        self.delay_ms = delay_ms
        self.pending = set(int(d) for d in pending)
        self.slot = slot

    def advance(self, t: int) -> list[int]:
        """Fire every deadline ``<= t``; returns them in time order."""
        due = sorted(d for d in self.pending if d <= t)
        if due:
            self.pending.difference_update(due)
            self.slot = None
        return due

    def handle(self, t: int, action: int) -> list[int]:
        """Handle one event; returns the deadlines that fired before it."""
        fired = self.advance(t)
        if action == ARM:
            deadline = t + self.delay_ms
            self.pending.add(deadline)
            self.slot = deadline
        elif action == CANCEL:
            if self.slot is not None:
                self.pending.discard(self.slot)
            self.slot = None
        return fired

    def drain(self) -> list[int]:
        """Fire everything still pending (end of input)."""
        due = sorted(self.pending)
        self.pending.clear()
        self.slot = None
        return due


def fold_events(times: np.ndarray, actions: np.ndarray, delay_ms: int) -> list[int]:
    """Deadlines fired by events already sorted in handling order."""
    timer = CancellableTimer(delay_ms)
    fired: list[int] = []
    for t, a in zip(times.tolist(), actions.tolist()):
        fired.extend(timer.handle(t, a))
    fired.extend(timer.drain())
    return fired


def action_column(sex: str = "sex", arm: str = "man", cancel: str = "women"):
    """Exact text ``arm`` arms, exact ``cancel`` cancels, anything else is ignored."""
    return (F.when(F.col(sex) == arm, F.lit(ARM))
             .when(F.col(sex) == cancel, F.lit(CANCEL)))


def cancellable_alerts(df: DataFrame, key: str, time_ms: str, seq: str, action: str,
                       delay_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS,
                       max_rows: int = DEFAULT_MAX_BUCKET_ROWS, segment_ms: int = SEGMENT_MS) -> DataFrame:
    """Every firing of the cancellable timer: ``key, fire_ms``.

    ``action`` holds ``ARM``, ``CANCEL`` or null; events are handled in
    ``(time_ms, seq)`` order within each key. Runs at once; the result reads the firings
    from the shared folder. ``segment_ms`` must be at least the delay.
    """
    if segment_ms < delay_ms:
        raise ValueError(f"segment_ms must be at least the delay of {delay_ms} ms")
    acting = (df.where(F.col(action).isNotNull())
              .select(F.col(key).alias("_key"), F.col(time_ms).alias("_t"),
                      F.col(seq).alias("_seq"), F.col(action).cast("int").alias("_a")))
    acting = with_buckets(acting, ["_key"], F.col("_t"), bucket_ms, max_rows)
    # Consecutive events at least delay_ms apart start a new independent piece.
    pieces = session_starts(acting, ["_key"], "_t", delay_ms - 1, "_bucket",
                            order=["_t", "_seq"], name="_piece")

    folded = _fold_segments(_segments(pieces, delay_ms, segment_ms), delay_ms, segment_ms)
    # Firings are few beside events; stored, they can be looked through for wrong guesses.
    folded = _written(folded)
    while (wrong := _wrong_guesses(folded)).take(1):
        rows = _segments(pieces, delay_ms, segment_ms).where(F.col("_role") != BEFORE).drop("_state").join(wrong, SEGMENT)
        folded = _written(folded.join(wrong, SEGMENT, "left_anti").unionByName(_fold_segments(rows, delay_ms, segment_ms)))
    return folded.where("fire_ms is not null").select(F.col("_key").alias(key), "fire_ms")


SEGMENT = ["_key", "_piece", "_segment"]
#: Rows of a segment: those just before it, its own, and those just after it.
BEFORE, OWN, AFTER = 0, 1, 2
#: Stands for an empty slot at the head of a written state.
NO_SLOT = -(2 ** 63)


def _written(df: DataFrame) -> DataFrame:
    folder = run_folder(df.sparkSession, "timer-segments")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _segments(pieces: DataFrame, delay_ms: int, segment_ms: int) -> DataFrame:
    """Cut each piece every ``segment_ms``; rows near a cut also go to the segment on its other side."""
    into = F.col("_t") - F.col("_piece")
    segment = F.floor(into / segment_ms).cast("long")
    offset = into - segment * segment_ms

    def place(shift: int, role: int) -> Column:
        return F.struct((segment + shift).alias("_segment"), F.lit(role).alias("_role"))

    places = F.array_compact(F.array(
        place(0, OWN), F.when(offset >= segment_ms - WARM_UP_DELAYS * delay_ms, place(1, BEFORE)),
        F.when((segment > 0) & (offset < delay_ms), place(-1, AFTER))))
    return pieces.select("_key", "_piece", "_t", "_seq", "_a", F.inline(places)).withColumn("_state", F.lit(None).cast("array<long>"))


def _wrong_guesses(folded: DataFrame) -> DataFrame:
    """Segments that began in another state than the one before them ended in, with that ``_state``."""
    along = Window.partitionBy("_key", "_piece").orderBy("_segment")
    borders = folded.where("began is not null").withColumn("_state", F.lag("ended").over(along))
    return borders.where("_segment > 0 and began != _state").select(*SEGMENT, "_state")


def _fold_segments(rows: DataFrame, delay_ms: int, segment_ms: int) -> DataFrame:
    """The firings of each segment, and the states it ``began`` and ``ended`` in if its piece has others.

    Each task folds its segments in one ordered pass over Arrow batches.
    """
    columns = [*SEGMENT, "_t", "_a", "_role", "_state"]
    ordered = rows.repartition(*SEGMENT).sortWithinPartitions(*SEGMENT, "_t", "_seq").select(*columns)
    kinds = {c: rows.schema[c].dataType.simpleString() for c in SEGMENT}
    schema = ", ".join([*(f"{c} {t}" for c, t in kinds.items()), "fire_ms long, began array<long>, ended array<long>"])

    def fold(batches):
        current, segment = None, None
        for pdf in batches:
            out: list[tuple] = []
            for *place, t, action, role, state in zip(*(pdf[c].tolist() for c in columns)):
                if place != current:
                    if segment is not None:
                        out += segment.finish()
                    current, segment = place, SegmentFold(place, delay_ms, segment_ms, state)
                segment.add(t, action, role)
            if segment is not None:
                out += segment.take()
            yield _frame(out)
        if segment is not None:
            yield _frame(segment.finish())

    return ordered.mapInPandas(fold, schema)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[*SEGMENT, "fire_ms", "began", "ended"], dtype=object)
    return frame.astype({"fire_ms": "Int64"})


class SegmentFold:
    """Folds the rows of one segment, from ``state`` or from what the rows before it lead to."""

    def __init__(self, place: list, delay_ms: int, segment_ms: int, state: Iterable[int] | None):
        self.place = tuple(place)
        self.start = place[1] + place[2] * segment_ms
        self.end = self.start + segment_ms
        slot, *pending = [NO_SLOT] if state is None else [int(x) for x in state]
        self.timer = CancellableTimer(delay_ms, pending, None if slot == NO_SLOT else slot)
        self.began: list[int] | None = None
        self.followed = False
        self.fired: list[int] = []

    def _state(self) -> list[int]:
        return [NO_SLOT if self.timer.slot is None else self.timer.slot, *sorted(self.timer.pending)]

    def add(self, t: int, action: int, role: int) -> None:
        if role == BEFORE:
            self.timer.handle(t, action)
        elif role == AFTER:
            self.followed = True
        else:
            if self.began is None:
                self.timer.advance(self.start - 1)
                self.began = self._state()
            self.fired += self.timer.handle(t, action)

    def take(self) -> list[tuple]:
        rows = [(*self.place, f, None, None) for f in self.fired]
        self.fired = []
        return rows

    def finish(self) -> list[tuple]:
        if self.began is None:
            return []
        self.fired += self.timer.advance(self.end - 1) if self.followed else self.timer.drain()
        border = [(*self.place, None, self.began, self._state())] if self.followed or self.place[2] else []
        return self.take() + border


def with_alert_message(alerts: DataFrame, key: str) -> DataFrame:
    return alerts.withColumn("message", messages.timer_alert("fire_ms", key))
