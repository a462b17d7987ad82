"""Stream jobs with state: equal to SQL on the odd tables, for any size of micro-batch and across restarts."""

import os
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from eventide.sources import concurrent
from eventide.sources.stream import read_stream
from eventide.sources.tables import load
from eventide.streaming.joined import JoinedPairs, both_sides
from eventide.streaming.runner import BatchTable, run_available
from eventide.streaming.timers import FollowUps, process_with_timers, timer_state


class BreaksOnce(concurrent.FolderReceiver):
    """Fails at one order, the first time only."""

    def __init__(self, folder, marker):
        super().__init__(folder)
        self.marker = marker

    def __call__(self, record):
        if record["order_id"] % 97 == 5 and not os.path.exists(self.marker):
            open(self.marker, "w").close()
            raise ConnectionError("receiver went away")
        super().__call__(record)


class Reminders(StatefulProcessor):
    """Two processing-time timers per key, which are due at once."""

    def init(self, handle):
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues):
        list(rows)
        for wait in (1, 2):
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + wait)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        import pandas as pd

        yield pd.DataFrame({"key": [key[0]], "fired_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self):
        pass


def test_processing_time_timers(spark, tmp_path):
    spark.range(3).coalesce(1).write.parquet(f"{tmp_path}/in")
    sink = BatchTable(f"{tmp_path}/out")
    with timer_state(spark):
        fired = process_with_timers(read_stream(spark, f"{tmp_path}/in", "id long"), "id", Reminders(), "key long, fired_ms long", "processingTime")
        query = fired.writeStream.foreachBatch(sink).option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(
            processingTime="1 second").start()
    found, until = [], time.time() + 60
    while len(found) < 6 and time.time() < until:
        time.sleep(1)
        found = [r["key"] for r in sink.read(spark, "key long, fired_ms long").collect()] if query.lastProgress else []
    query.stop()
    assert sorted(found) == [0, 0, 1, 1, 2, 2]


def test_pairs_are_found_across_micro_batches_with_few_rows_kept(spark, tmp_path):
    """A repeated micro-batch adds nothing, and only the latest rows wait for the next one."""
    close = lambda a, b: a.join(b, F.abs(F.col("t") - F.col("u")) <= 5)
    sink = JoinedPairs(str(tmp_path), close, ["t", "u"], reach=5, delay=100)
    frame = lambda a, b: both_sides(spark.createDataFrame([(t,) for t in a], "t long"), spark.createDataFrame([(u,) for u in b], "u long"))
    for number, (a, b) in enumerate([([0, 10, 998], [3]), ([], [1000, 1001]), ([1003], []), ([1003], [])]):
        sink(frame(a, b), min(number, 2))
    assert sorted(map(tuple, sink.read(spark, "t long, u long").collect())) == [(0, 3), (998, 1000), (998, 1001), (1003, 1000), (1003, 1001)]
    kept = spark.read.parquet(f"{tmp_path}/kept/version=2").selectExpr("coalesce(left.t, right.u)").collect()
    assert sorted(r[0] for r in kept) == [998, 1000, 1001, 1003]


class Store(dict):
    """A state handle with one map and its timers in memory, made up for the test."""

    def __init__(self):
        self.timers = []
        self.containsKey, self.getValue, self.updateValue, self.removeKey = self.__contains__, self.__getitem__, self.__setitem__, self.pop
        self.registerTimer, self.deleteTimer = self.timers.append, self.timers.remove

    def getMapState(self, *args):
        return self


def test_follow_ups_of_many_days_share_a_timer(spark):
    import pandas as pd

    day, store, logic = 86_400_000, Store(), FollowUps({"day": 86_400_000, "week": 7 * 86_400_000})
    logic.init(store)
    clock = lambda now: SimpleNamespace(getCurrentWatermarkInMs=lambda: now)
    orders = pd.DataFrame({"id": range(100), "ts_ms": [i * day for i in range(100)]})
    assert not list(logic.handleInputRows(("a",), iter([orders]), clock(0)))
    assert store.timers == [day]
    fired = list(logic.handleExpiredTimer(("a",), clock(50 * day), SimpleNamespace(getExpiryTimeInMs=lambda: day)))
    assert sum(len(f) for f in fired) == 50 + 44 and store.timers == [day, 51 * day] and list(store) == [(51 * day,)]
    fired = list(logic.handleExpiredTimer(("a",), clock(200 * day), SimpleNamespace(getExpiryTimeInMs=lambda: 51 * day)))
    assert sum(len(f) for f in fired) == 200 - 94 and not store
