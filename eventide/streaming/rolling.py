"""Rolling totals on a stream: per key, the rows of the latest stretch of event time, in arrival order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.session import ship_package

ROLLING_STATE = "newest long, ts array<long>, amount array<long>, known array<boolean>"


def rolling_totals(newest: int | None, ts: np.ndarray, amount: np.ndarray, known: np.ndarray, old: int,
                   span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each row from ``old`` on: the newest time so far, and the frame's rows, sum and known amounts.

    A frame holds the rows up to this one that are less than ``span`` older than the newest time. So a
    row is in the frames from its own up to the first whose newest time leaves it behind.
    """
    tops = np.maximum.accumulate(np.append(ts[:0] if newest is None else [newest], ts[old:]))[newest is not None:]
    begin = np.maximum(np.arange(len(ts)) - old, 0)
    end = np.maximum(begin, np.searchsorted(tops, ts + span, "left"))

    def over_time(values: np.ndarray) -> np.ndarray:
        change = np.zeros(len(tops) + 1, np.int64)
        np.add.at(change, begin, values)
        np.add.at(change, end, -values)
        return np.cumsum(change)[:-1]

    return tops, over_time(np.ones(len(ts), np.int64)), over_time(np.where(known, amount, 0)), over_time(known.astype(np.int64))


def _rolling(span: int):
    def step(key, chunks, state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks)).sort_values(["id", "ts"], kind="stable")
        newest, *kept = state.get if state.exists else (None, [], [], [])
        known = rows["amount"].notna().to_numpy()
        ts = np.concatenate([np.array(kept[0], np.int64), rows["ts"].to_numpy(np.int64)])
        amount = np.concatenate([np.array(kept[1], np.int64), rows["amount"].fillna(0).to_numpy(np.int64)])
        known = np.concatenate([np.array(kept[2], bool), known])
        tops, count, total, n_known = rolling_totals(newest, ts, amount, known, len(kept[0]), span)
        stay = ts > tops[-1] - span
        state.update((int(tops[-1]), ts[stay].tolist(), amount[stay].tolist(), known[stay].tolist()))
        yield pd.DataFrame({"id": rows["id"].to_numpy(), "key": pd.Series([key[0]] * len(rows), dtype=object), "newest": tops,
                            "rows": count, "total": pd.Series(total, dtype="Int64").where(n_known > 0)})
    return step


def rolling_sum(stream: DataFrame, key: str, order: str, ts: str, amount: str, hours: int) -> DataFrame:
    """For every row, its key's rows and sum of ``amount`` over the latest ``hours`` of event time.

    Rows count in the order of the number ``order``, in which the stream delivers them. Per key, Spark's
    state holds only the rows of the latest hours. Columns: order, key, ``newest`` (the key's largest time
    so far), ``rows`` and ``total`` (null if no amount in the frame is known). Rows without a key or a
    time are left out. A late row counts while it is within the latest hours; rows once given out stay.
    """
    ship_package(stream.sparkSession)
    kind = stream.schema[key].dataType.simpleString()
    rows = stream.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(order).cast("long").alias("id"), F.col(key).alias("key"), F.unix_micros(ts).alias("ts"), F.col(amount).cast("long").alias("amount"))
    found = rows.groupBy("key").applyInPandasWithState(
        _rolling(hours * 3_600_000_000), f"id long, key {kind}, newest long, rows long, total long", ROLLING_STATE, "append",
        GroupStateTimeout.NoTimeout)
    return found.select(F.col("id").alias(order), F.col("key").alias(key), F.timestamp_micros("newest").alias("newest"), "rows", "total")
