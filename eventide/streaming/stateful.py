"""Stateful stream operators on ``applyInPandasWithState``.

Each keeps one key's state between micro-batches (and across restarts, in the checkpoint). Within a
micro-batch a key's rows arrive in several unsorted chunks, so they are gathered and sorted by the
order column before the step runs; across micro-batches, arrival order is batch order. The state
of a key is small: a count, a leader record, or the top-speed window's anchor and live buffer.
Keys never expire by default, like the keyed state of the jobs they serve.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.operators import triggers
from eventide.session import ship_package


def _gather(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    parts = [c for c in chunks if len(c)]
    if not parts:
        return pd.DataFrame()
    pdf = pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]
    return pdf.sort_values(order, kind="stable", ignore_index=True)


RUNNING_COUNT_SCHEMA = "line_id long, pos int, word string, running_count long"


def _running_count(key, chunks, state: GroupState):
    pdf = _gather(chunks, ["line_id", "pos"])
    if pdf.empty:
        return
    seen = state.get[0] if state.exists else 0
    n = len(pdf)
    state.update((seen + n,))
    yield pd.DataFrame({"line_id": pdf["line_id"], "pos": pdf["pos"], "word": pdf["word"],
                        "running_count": np.arange(seen + 1, seen + n + 1, dtype="int64")})


def running_word_counts(tokens: DataFrame) -> DataFrame:
    """Each token occurrence with its word's running count, from a stream of ``line_id, pos, word``."""
    ship_package(tokens.sparkSession)
    return tokens.groupBy("word").applyInPandasWithState(
        _running_count, RUNNING_COUNT_SCHEMA, "count long", "append", GroupStateTimeout.NoTimeout)


LEADER_SCHEMA = ("order_id long, product_name string, leader_order_id long, leader_price int, "
                 "leader_customer_name string")
LEADER_STATE = "price int, order_id long, customer_name string"


def _price_leader(key, chunks, state: GroupState):
    pdf = _gather(chunks, ["order_id"])
    if pdf.empty:
        return
    best = state.get if state.exists else None
    ids, prices, names = pdf["order_id"].tolist(), pdf["price"].tolist(), pdf["customer_name"].tolist()
    out_id, out_price, out_name = [], [], []
    for oid, price, name in zip(ids, prices, names):
        if price is not None and not (isinstance(price, float) and np.isnan(price)):
            price = int(price)
            if best is None or price > best[0] or (price == best[0] and oid < best[1]):
                best = (price, int(oid), name if isinstance(name, str) else None)
        out_id.append(best[1] if best else None)
        out_price.append(best[0] if best else None)
        out_name.append(best[2] if best else None)
    if best is not None:
        state.update(best)
    yield pd.DataFrame({"order_id": pdf["order_id"], "product_name": key[0],
                        "leader_order_id": pd.array(out_id, dtype="Int64"),
                        "leader_price": pd.array(out_price, dtype="Int32"),
                        "leader_customer_name": out_name})


def price_leaders(orders: DataFrame) -> DataFrame:
    """For every order of a stream, its product's highest-priced order so far (earliest on ties)."""
    ship_package(orders.sparkSession)
    kept = orders.where(F.col("product_name").isNotNull()).select("order_id", "product_name", "price", "customer_name")
    return kept.groupBy("product_name").applyInPandasWithState(
        _price_leader, LEADER_SCHEMA, LEADER_STATE, "append", GroupStateTimeout.NoTimeout)


TOP_SPEED_STATE = ("anchor double, max_ts long, speeds array<int>, ids array<long>, tss array<long>, "
                   "dists array<double>")


def _top_speed_fn(horizon: int, threshold: float):
    def fn(key, chunks, state: GroupState):
        pdf = _gather(chunks, ["reading_id"])
        if pdf.empty:
            return
        st = triggers.TopSpeedState()
        if state.exists:
            anchor, max_ts, speeds, ids, tss, dists = state.get
            st.anchor, st.max_ts = anchor, max_ts
            st.heap = [(-int(s), int(i), int(t), float(d)) for s, i, t, d in zip(speeds, ids, tss, dists)]
            heapq.heapify(st.heap)
        fired = triggers.top_speed_step(st, pdf["reading_id"].to_numpy(), triggers._speeds(pdf["speed"]),
                                        pdf["distance"].to_numpy(dtype="float64"), pdf["ts_ms"].to_numpy(),
                                        threshold, horizon)
        if st.max_ts is not None:
            cutoff = st.max_ts - horizon
            st.heap = [h for h in st.heap if h[2] > cutoff]
        state.update((st.anchor, st.max_ts, [-h[0] for h in st.heap], [h[1] for h in st.heap],
                      [h[2] for h in st.heap], [h[3] for h in st.heap]))
        if fired:
            yield triggers.top_speed_frame(fired, int(key[0]))
    return fn


def top_speed(readings: DataFrame, horizon: int, threshold: float = 50.0) -> DataFrame:
    """The top-speed window on a stream of readings; one row per firing, state kept per car.

    Records with null distance or time are skipped. Buffered records at or below the newest time
    minus ``horizon`` can never win again, so they are dropped from the state after each batch.
    """
    ship_package(readings.sparkSession)
    kept = (readings.where(F.col("distance").isNotNull() & F.col("ts_ms").isNotNull())
            .select("car_id", "reading_id", "speed", "distance", "ts_ms"))
    return kept.groupBy("car_id").applyInPandasWithState(
        _top_speed_fn(horizon, threshold), triggers.TOP_SPEED_SCHEMA, TOP_SPEED_STATE, "append",
        GroupStateTimeout.NoTimeout)


IDLE_ALERT_SCHEMA = "car_id int, last_seen_ms long, alert_ms long, resumed_ms long, source string"


def _idle_fn(idle_ms: int):
    def fn(key, chunks, state: GroupState):
        car = int(key[0])
        if state.hasTimedOut:
            last = state.get[0]
            state.remove()
            yield pd.DataFrame({"car_id": [car], "last_seen_ms": [last], "alert_ms": [last + idle_ms],
                                "resumed_ms": pd.array([None], dtype="Int64"), "source": ["timer"]})
            return
        pdf = _gather(chunks, ["ts_ms"])
        if pdf.empty:
            return
        times = np.unique(pdf["ts_ms"].to_numpy(dtype="int64"))
        if state.exists:
            # A late reading lies among earlier ones that are no longer known, so only the time from
            # the newest known reading on is judged.
            times = np.unique(np.concatenate(([state.get[0]], times[times > state.get[0]])))
        gaps = np.flatnonzero(np.diff(times) > idle_ms)
        last = int(times[-1])
        state.update((last,))
        deadline = last + idle_ms
        if deadline > state.getCurrentWatermarkMs():
            state.setTimeoutTimestamp(deadline)
        if len(gaps):
            yield pd.DataFrame({"car_id": car, "last_seen_ms": times[gaps], "alert_ms": times[gaps] + idle_ms,
                                "resumed_ms": pd.array(times[gaps + 1], dtype="Int64"), "source": "gap"})
    return fn


def idle_alerts(readings: DataFrame, idle_ms: int = 60_000, delay: str = "10 minutes") -> DataFrame:
    """Alerts when a car has sent no reading for ``idle_ms`` of event time.

    An event-time timer per car is set to its newest reading plus ``idle_ms``; it fires when the
    watermark (newest event time minus ``delay``) passes it and no newer reading came. Gaps that are
    already closed inside one micro-batch raise an alert at once, with the reading that ended them.
    """
    ship_package(readings.sparkSession)
    timed = (readings.where(F.col("ts_ms").isNotNull()).withColumn("event_ts", F.timestamp_millis("ts_ms"))
             .withWatermark("event_ts", delay).select("car_id", "ts_ms", "event_ts"))
    return timed.groupBy("car_id").applyInPandasWithState(
        _idle_fn(idle_ms), IDLE_ALERT_SCHEMA, "last_ts long", "append", GroupStateTimeout.EventTimeTimeout)


def process_keyed(df: DataFrame, key: str, processor, schema: str, state_schema: str,
                  time_mode: str = "none") -> DataFrame:
    """User logic with keyed state and timers on a stream (or table).

    ``processor(key, chunks, state)`` yields pandas frames of ``schema``; ``state`` is Spark's
    ``GroupState`` (``get``, ``update``, ``remove``, ``setTimeoutDuration``,
    ``setTimeoutTimestamp``, ``getCurrentWatermarkMs``, ``hasTimedOut``). ``time_mode`` picks the
    timers: ``"none"``, ``"processing"`` or ``"event"`` (the input then needs a watermark).
    """
    timeout = {"none": GroupStateTimeout.NoTimeout, "processing": GroupStateTimeout.ProcessingTimeTimeout,
               "event": GroupStateTimeout.EventTimeTimeout}[time_mode]
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInPandasWithState(processor, schema, state_schema, "append", timeout)
