"""Concurrent delivery to a slow external receiver, with back-pressure, from tables and streams.

Every task hands its records to at most ``threads`` concurrent receiver calls, with at most
``capacity`` records waiting; when both are used up, reading the partition blocks (back-pressure).
A task returns only after every accepted record has been delivered, so a stream's micro-batch
commits only after its deliveries finish. A receiver exception fails the task, and Spark retries
it; retried records may arrive twice (at-least-once), none is lost. Null values are never passed on;
whole records always are, with their null fields.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import open_new_file, ship_package

DEFAULT_THREADS = 10
DEFAULT_CAPACITY = 500


def deliver_all(values: Iterable, receiver: Callable[[str], None], threads: int = DEFAULT_THREADS,
                capacity: int = DEFAULT_CAPACITY) -> int:
    """Delivers the non-null ``values`` with bounded concurrency; returns how many were delivered.

    Raises the first receiver error once the calls already running have finished.
    """
    slots = threading.BoundedSemaphore(threads + capacity)
    pending: set[Future] = set()
    errors: list[BaseException] = []
    lock = threading.Lock()
    delivered = 0

    def finished(fut: Future) -> None:
        slots.release()
        with lock:
            pending.discard(fut)
            if fut.exception() is not None:
                errors.append(fut.exception())

    with ThreadPoolExecutor(max_workers=threads, thread_name_prefix="deliver") as pool:
        try:
            for value in values:
                if value is None:
                    continue
                while not slots.acquire(timeout=0.1):
                    if errors:
                        break
                if errors:
                    break
                fut = pool.submit(receiver, value)
                with lock:
                    pending.add(fut)
                fut.add_done_callback(finished)
                delivered += 1
            while True:
                with lock:
                    left = set(pending)
                if not left or errors:
                    break
                wait(left, timeout=0.5, return_when=FIRST_COMPLETED)
        finally:
            if errors:
                pool.shutdown(wait=True, cancel_futures=True)
    if errors:
        raise errors[0]
    return delivered


def write_concurrent(df: DataFrame, column: str, receiver_factory: Callable[[], Callable[[str], None]],
                     threads: int = DEFAULT_THREADS, capacity: int = DEFAULT_CAPACITY) -> None:
    """Delivers every non-null value of ``column`` to a receiver made once per task.

    ``receiver_factory`` runs on the executor, so a connection is opened where it is used.
    """
    def run(rows):
        receiver = receiver_factory()
        try:
            deliver_all((r[0] for r in rows), receiver, threads, capacity)
        finally:
            close = getattr(receiver, "close", None)
            if close is not None:
                close()

    ship_package(df.sparkSession)
    df.select(column).foreachPartition(run)


def write_stream_concurrent(column: str, receiver_factory: Callable[[], Callable[[str], None]],
                            threads: int = DEFAULT_THREADS, capacity: int = DEFAULT_CAPACITY):
    """A ``foreachBatch`` sink delivering each micro-batch with ``write_concurrent``.

    The batch's checkpoint commits only after this function returns, that is after all its
    records have been delivered.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_concurrent(batch, column, receiver_factory, threads, capacity)
    return sink


def write_records(df: DataFrame, receiver_factory: Callable[[], Callable[[dict], None]], threads: int = DEFAULT_THREADS,
                  capacity: int = DEFAULT_CAPACITY) -> int:
    """Delivers every row as a whole record to a receiver made once per task; returns how many.

    A record is a dict of the row's columns in their types. Times carry their zone and microseconds, and
    null fields are None.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        receiver = receiver_factory()
        try:
            records = (record for batch in batches for record in batch.to_pylist())
            yield pa.RecordBatch.from_pydict({"delivered": [deliver_all(records, receiver, threads, capacity)]})
        finally:
            close = getattr(receiver, "close", None)
            if close is not None:
                close()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, "delivered long").agg(F.sum("delivered")).first()[0] or 0


def write_stream_records(receiver_factory: Callable[[], Callable[[dict], None]], threads: int = DEFAULT_THREADS,
                         capacity: int = DEFAULT_CAPACITY):
    """A ``foreachBatch`` sink for ``write_records``: a batch commits only after all its records are delivered."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_records(batch, receiver_factory, threads, capacity)

    return sink


class FolderReceiver:
    """A slow receiver that records each value it gets as a JSON line in a folder.

    Stands in for an external system: each call sleeps ``delay_ms`` and appends the value to this
    receiver's own file, so values from many tasks and threads never mix within a line.
    """

    def __init__(self, folder: str, delay_ms: float = 0.0):
        self.delay = delay_ms / 1000.0
        self.lock = threading.Lock()
        self.handle = open_new_file(folder, f"received-{uuid.uuid4().hex}.jsonl")

    def __call__(self, value: str | dict) -> None:
        if self.delay:
            time.sleep(self.delay)
        record = value if isinstance(value, dict) else {"value": value}
        line = json.dumps(record, ensure_ascii=False, default=lambda time: time.isoformat())
        with self.lock:
            self.handle.write(line + "\n")

    def close(self) -> None:
        with self.lock:
            self.handle.close()


def folder_receiver(folder: str, delay_ms: float = 0.0) -> Callable[[], FolderReceiver]:
    """A factory of ``FolderReceiver`` for ``write_concurrent``."""
    def make() -> FolderReceiver:
        return FolderReceiver(folder, delay_ms)
    return make


def read_received(spark: SparkSession, folder: str, schema: str = "value string") -> DataFrame:
    """What a ``FolderReceiver`` folder holds: one row per received value, or record with the columns ``schema``.

    A line that a killed task left half written is no delivery and is dropped.
    """
    from eventide.streaming.runner import list_names

    if not any(n.endswith(".jsonl") for n in list_names(spark, folder)):
        return spark.createDataFrame([], schema)
    found = spark.read.schema(schema).option("mode", "DROPMALFORMED").json(folder)
    return found.where("value IS NOT NULL") if found.columns == ["value"] else found
