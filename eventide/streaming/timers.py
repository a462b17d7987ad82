"""Keyed stream logic with any number of timers per key, and follow-ups scheduled with them.

State and timers live in Spark's state store and survive a restart. Several timers per key need the
RocksDB store; start such a query inside ``timer_state``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventide.session import ship_package

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ROWS = 5_000


@contextmanager
def timer_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which timers need; the setting is put back after."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def with_clock(stream: DataFrame, ts: str, delay: str = "0 seconds") -> DataFrame:
    """``stream`` with event time driven by ``ts``, but without ever dropping a late row.

    Every row is doubled: one copy only moves the watermark and ends here, the other keeps its columns
    and has no event time of its own (``clock`` is null), so no operator after this takes it for late.
    """
    row = F.struct(*stream.columns)
    both = F.explode(F.array(F.struct(row.alias("row"), F.lit(None).cast("timestamp").alias("clock")),
                             F.struct(F.lit(None).cast(stream.schema).alias("row"), F.coalesce(ts, F.timestamp_seconds(F.lit(0))).alias("clock"))))
    ticking = stream.select(both.alias("both")).select("both.*").withWatermark("clock", delay)
    # A condition on other columns would be moved in front of the watermark and take its rows away.
    return ticking.where("clock IS NULL").select("row.*", "clock")


def process_with_timers(stream: DataFrame, key: str, processor: StatefulProcessor, schema: str,
                        time_mode: str = "eventTime") -> DataFrame:
    """User logic per key, a ``StatefulProcessor``, with as many timers of ``time_mode`` as it registers.

    ``time_mode`` is ``eventTime`` (the stream then needs a watermark, see ``with_clock``) or
    ``processingTime``. Null is a key of its own.
    """
    ship_package(stream.sparkSession)
    return stream.groupBy(key).transformWithStateInPandas(processor, schema, "Append", time_mode)


class FollowUps(StatefulProcessor):
    """Follow-ups of every row, each emitted once when event time reaches it.

    Those of up to ``_ROWS`` rows wait together, with one timer at the time when the first of them is due,
    so a key with few rows costs few calls to the state store, and one with many never has them in one value.
    """

    def __init__(self, delays: Mapping[str, int]):
        self.delays = dict(delays)

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "first long", "ids array<long>, names array<string>, due array<long>")

    def _settle(self, key, ids: np.ndarray, names: np.ndarray, due: np.ndarray, now: int) -> Iterator[pd.DataFrame]:
        """Emits what is due and lets the rest wait for a timer at its first time."""
        over = due <= now
        if not over.all():
            left = [c[~over].tolist() for c in (ids, names, due)]
            first = min(left[2])
            if self.waiting.containsKey((first,)):
                left = [[*old, *new] for old, new in zip(self.waiting.getValue((first,)), left)]
            else:
                self.handle.registerTimer(first)
            self.waiting.updateValue((first,), tuple(left))
        if over.any():
            yield pd.DataFrame({"id": ids[over], "key": pd.Series([key[0]] * int(over.sum()), dtype=object),
                                "follow_up": names[over], "due_ms": due[over]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs()
        for frame in rows:
            for at in range(0, len(frame), _ROWS):
                part = frame.iloc[at:at + _ROWS]
                names = np.repeat(np.array(list(self.delays), dtype=object), len(part))
                ids = np.tile(part["id"].to_numpy(np.int64), len(self.delays))
                due = np.concatenate([part["ts_ms"].to_numpy(np.int64) + delay for delay in self.delays.values()])
                yield from self._settle(key, ids, names, due, now)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        first = expiredTimerInfo.getExpiryTimeInMs()
        if self.waiting.containsKey((first,)):
            ids, names, due = self.waiting.getValue((first,))
            self.waiting.removeKey((first,))
            yield from self._settle(key, np.asarray(ids, np.int64), np.asarray(names, object), np.asarray(due, np.int64),
                                    timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def follow_ups(stream: DataFrame, id_col: str, key: str, ts: str, delays: Mapping[str, int]) -> DataFrame:
    """For every distinct ``id_col``, one row per entry of ``delays`` once event time reaches ``ts`` plus it.

    ``delays`` are milliseconds by name. Event time is the largest ``ts`` so far in the whole stream. Rows
    that come later than that still count; what is due by then is emitted at once. Columns: the id, the
    key, ``follow_up`` and ``due_ts``.
    """
    rows = with_clock(stream.select(F.col(id_col).alias("id"), F.col(key).alias("key"), F.col(ts).alias("ts")), "ts")
    rows = rows.dropDuplicates(["id"]).select("id", "key", F.unix_millis("ts").alias("ts_ms"), "clock")
    kinds = {name: stream.schema[name].dataType.simpleString() for name in (id_col, key)}
    found = process_with_timers(rows, "key", FollowUps(delays), f"id {kinds[id_col]}, key {kinds[key]}, follow_up string, due_ms long")
    return found.select(F.col("id").alias(id_col), F.col("key").alias(key), "follow_up", F.timestamp_millis("due_ms").alias("due_ts"))
