"""The distance trigger and the top-speed window: sequential per-key scans.

A record fires when its measure has grown by more than a threshold since the anchor, the measure at
the last firing (the first record only sets the anchor). The anchor moves only on firings, so this
is not ``floor(distance / 50)`` or a ``lag`` and needs one ordered pass per key.

The top-speed window keeps a buffer of the key's records. On every firing it evicts, for good, the
records with ``ts <= max(ts) - horizon`` and reports the fastest remaining record, the smallest
order on ties (null speeds never win). The buffer is otherwise kept, so a record can win again.
Because the cutoff only moves forward, evicted records are dropped lazily from a heap.

Batch input runs as ``repartition(key).sortWithinPartitions(key, order).mapInPandas``: each task
streams its sorted rows in Arrow batches and carries the per-key state across batches, so memory
holds one key's buffer, never a whole key. Streams keep the same state in
``applyInPandasWithState`` (see ``eventide.streaming.stateful``); both call the step functions here.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP_SPEED_SCHEMA = ("car_id int, fire_reading_id bigint, reading_id bigint, speed int, "
                    "distance double, ts_ms bigint")


@dataclass
class TriggerState:
    """Anchor of one key's distance trigger."""
    anchor: float | None = None


def trigger_step(state: TriggerState, distances: np.ndarray, threshold: float) -> tuple[list[int], list[float]]:
    """Runs the trigger over one key's records in order; returns firing indexes and their anchors."""
    fired, anchors = [], []
    anchor = state.anchor
    for i, d in enumerate(distances.tolist()):
        if anchor is None:
            anchor = d
        elif d - anchor > threshold:
            fired.append(i)
            anchors.append(anchor)
            anchor = d
    state.anchor = anchor
    return fired, anchors


@dataclass
class TopSpeedState:
    """One key's top-speed window: trigger anchor, newest time and the buffer of candidates.

    The heap holds ``(-speed, order, ts, distance)`` of records with a speed; ``max_ts`` covers
    every record seen, since the newest record is never evicted.
    """
    anchor: float | None = None
    max_ts: int | None = None
    heap: list = field(default_factory=list)
    live_hint: int = 0


def top_speed_step(state: TopSpeedState, order: np.ndarray, speed: list, distance: np.ndarray,
                   ts: np.ndarray, threshold: float, horizon: int) -> list[tuple]:
    """Feeds one key's records, in order, through the window; returns one tuple per firing.

    Each tuple is ``(fire_order, winner_order, winner_speed, winner_distance, winner_ts)`` with the
    winner fields None when no buffered record has a speed.
    """
    out = []
    heap = state.heap
    for o, s, d, t in zip(order.tolist(), speed, distance.tolist(), ts.tolist()):
        if s is not None:
            heapq.heappush(heap, (-s, o, t, d))
        state.max_ts = t if state.max_ts is None else max(state.max_ts, t)
        if state.anchor is None:
            state.anchor = d
            continue
        if not d - state.anchor > threshold:
            continue
        state.anchor = d
        cutoff = state.max_ts - horizon
        while heap and heap[0][2] <= cutoff:
            heapq.heappop(heap)
        if heap:
            neg, wo, wt, wd = heap[0]
            out.append((o, wo, -neg, wd, wt))
        else:
            out.append((o, None, None, None, None))
        if len(heap) > 1024 and len(heap) > 2 * state.live_hint:
            heap[:] = [h for h in heap if h[2] > cutoff]
            heapq.heapify(heap)
            state.live_hint = len(heap)
    return out


def _speeds(values: pd.Series) -> list:
    return [None if (v is None or (isinstance(v, float) and math.isnan(v))) else int(v)
            for v in values.tolist()]


def _key_runs(keys: np.ndarray):
    """Start and end indexes of runs of equal keys in a sorted batch."""
    if len(keys) == 0:
        return
    cut = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    starts = np.concatenate(([0], cut))
    ends = np.concatenate((cut, [len(keys)]))
    yield from zip(starts.tolist(), ends.tolist())


def _sorted_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, order)


def distance_firings(df: DataFrame, key: str = "car_id", order: str = "reading_id",
                     measure: str = "distance", threshold: float = 50.0) -> DataFrame:
    """The records at which ``measure`` has grown by more than ``threshold`` since the last firing.

    Records with a null measure are skipped. Output: ``order, key, measure, anchor``, under the
    names given, the measure as a double.
    """
    from eventide.session import ship_package

    ship_package(df.sparkSession)
    rows = _sorted_by_key(df.where(F.col(measure).isNotNull()).select(key, order, measure), key, order)

    def scan(batches):
        current, state = None, TriggerState()
        for pdf in batches:
            keys = pdf[key].to_numpy()
            res = []
            for a, b in _key_runs(keys):
                k = keys[a]
                if k != current:
                    current, state = k, TriggerState()
                part = pdf.iloc[a:b]
                fired, anchors = trigger_step(state, part[measure].to_numpy(dtype="float64"), threshold)
                if fired:
                    res.append(pd.DataFrame({
                        order: part[order].to_numpy()[fired],
                        key: part[key].to_numpy()[fired],
                        measure: part[measure].to_numpy(dtype="float64")[fired],
                        "anchor": anchors}))
            if res:
                yield pd.concat(res, ignore_index=True)

    types = {c: df.schema[c].dataType.simpleString() for c in (order, key)}
    return rows.mapInPandas(scan, f"`{order}` {types[order]}, `{key}` {types[key]}, `{measure}` double, anchor double")


def top_speed_frame(rows: list[tuple], key_value) -> pd.DataFrame:
    """Firings of one key as a frame with the top-speed output columns."""
    return pd.DataFrame({
        "car_id": [key_value] * len(rows),
        "fire_reading_id": [r[0] for r in rows],
        "reading_id": pd.array([r[1] for r in rows], dtype="Int64"),
        "speed": pd.array([r[2] for r in rows], dtype="Int32"),
        "distance": pd.array([r[3] for r in rows], dtype="Float64"),
        "ts_ms": pd.array([r[4] for r in rows], dtype="Int64"),
    })


def top_speed(df: DataFrame, horizon: int, threshold: float = 50.0, key: str = "car_id",
              order: str = "reading_id") -> DataFrame:
    """Top-speed window over a table of readings (``car_id, reading_id, speed, distance, ts_ms``).

    Records with null distance or null time are skipped. One row per firing.
    """
    from eventide.session import ship_package

    ship_package(df.sparkSession)
    kept = df.where(F.col("distance").isNotNull() & F.col("ts_ms").isNotNull())
    rows = _sorted_by_key(kept.select(key, order, "speed", "distance", "ts_ms"), key, order)

    def scan(batches):
        current, state = None, TopSpeedState()
        for pdf in batches:
            keys = pdf[key].to_numpy()
            res = []
            for a, b in _key_runs(keys):
                k = keys[a]
                if k != current:
                    current, state = k, TopSpeedState()
                part = pdf.iloc[a:b]
                fired = top_speed_step(state, part[order].to_numpy(), _speeds(part["speed"]),
                                       part["distance"].to_numpy(dtype="float64"),
                                       part["ts_ms"].to_numpy(), threshold, horizon)
                if fired:
                    res.append(top_speed_frame(fired, int(k)))
            if res:
                yield pd.concat(res, ignore_index=True)

    return rows.mapInPandas(scan, TOP_SPEED_SCHEMA)
