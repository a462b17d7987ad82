"""The distance trigger and the top-speed window without one task per key.

The trigger is sequential: a record fires when its measure exceeds the anchor (the measure at the
last firing) by more than the threshold. Still, the records of one key can be split into segments
that run in parallel, because little of what came before matters to a segment:

* Every firing record is a new high of its segment. From a given high on, the later firings are
  fixed, and so is the anchor that the segment ends with.
* The anchor that enters a segment lies between the highest earlier measure less the threshold and
  that measure. So the segment's first firing is one of its few highs from that measure on, up to the
  first one above it by more than the threshold.

Each segment that has a successor is therefore summarised by these highs and the anchor each leads to
(highs in a row that lead to the same anchor count as one). A walk over a key's summaries gives every
segment its true anchor, and all segments then fire in parallel, exactly as one ordered scan would.

The top-speed window then needs no buffer at all. Evictions happen at firings with a cutoff that
only grows (the newest time so far minus the horizon), so a record is still buffered at a firing
exactly when it arrived no later and its time is above that firing's cutoff. Each firing's winner is
found by joining the firings with the records on the key and a time bucket of the horizon's width.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.keyed import DEFAULT_BUCKET_WIDTH, running_agg
from eventide.operators.triggers import TriggerState, trigger_step
from eventide.session import ship_package

# Segments hold about this many records.
DEFAULT_SEGMENT_ROWS = 500_000
_ROWS_OUT = 10_000


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Each segment whole: key, number, the measure of its head row (a list, empty without one), and
    the order values and measures of its records. Rows arrive sorted, the head row first."""
    current, parts = None, []

    def whole() -> tuple:
        head, ords, measures = parts[0] if len(parts) == 1 else map(np.concatenate, zip(*parts))
        n = int(head[0])
        return *current, measures[:n].tolist(), ords[n:], measures[n:]

    for pdf in batches:
        keys, segs = pdf["key"].to_numpy(), pdf["seg"].to_numpy()
        columns = pdf["head"].to_numpy(), pdf["ord"].to_numpy(), pdf["measure"].to_numpy(dtype="float64")
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]) | (segs[1:] != segs[:-1])) + 1).tolist(), len(pdf)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if parts and current != (keys[a], segs[a]):
                yield whole()
                parts = []
            current = keys[a], segs[a]
            parts.append(tuple(c[a:b] for c in columns))
    if parts:
        yield whole()


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows gathered into frames."""
    out = []
    for row in rows:
        out.append(row)
        if len(out) == _ROWS_OUT:
            yield pd.DataFrame(out, columns=columns)
            out = []
    if out:
        yield pd.DataFrame(out, columns=columns)


def _last_anchors(highs: list[float], threshold: float) -> list[float]:
    """For each of the rising ``highs``, the anchor at the end if the trigger fires there."""
    last, after = list(highs), len(highs)
    for i in range(len(highs) - 1, -1, -1):
        while highs[after - 1] - highs[i] > threshold:
            after -= 1
        if after < len(highs):
            last[i] = last[after]
    return last


def _summarise(threshold: float):
    """Per segment rows ``(n, entry, out)``: a first firing at or below ``entry``, and above that of
    the row before, leads to the anchor ``out``. A key's first segment has one row."""
    def rows(batches):
        for key, seg, top, _, measures in _segments(batches):
            if not top:
                state = TriggerState()
                trigger_step(state, measures, threshold)
                yield key, seg, 1, None, state.anchor
                continue
            known = measures[~np.isnan(measures)]
            before = np.maximum.accumulate(np.append(top[0], known))[:-1]
            highs = known[known > before].tolist()
            last = _last_anchors(highs, threshold)
            n = 1
            for i, high in enumerate(highs):
                enough = high - top[0] > threshold
                if enough or i + 1 == len(highs) or last[i + 1] != last[i]:
                    yield key, seg, n, high, last[i]
                    n += 1
                if enough:
                    break

    return lambda batches: _frames(rows(batches), ["key", "seg", "n", "entry", "out"])


def _walk(threshold: float):
    """The anchor that enters each segment but a key's first. Row 0 of a segment announces it."""
    def rows(batches):
        current, anchor, first, open_ = None, None, True, False
        for pdf in batches:
            for key, seg, n, entry, out in zip(*(pdf[c].tolist() for c in ("key", "seg", "n", "entry", "out"))):
                if n == 0:
                    first = key != current
                    current, open_ = key, True
                    if not first:
                        yield key, seg, anchor
                elif open_ and (first or entry - anchor > threshold):
                    anchor, open_ = out, False

    return lambda batches: _frames(rows(batches), ["key", "seg", "measure"])


def _fire(threshold: float):
    """The firings of each segment, from the anchor in its head row on."""
    def run(batches):
        found = {"ord": [], "key": [], "measure": [], "anchor": []}
        for key, _, anchor, ords, measures in _segments(batches):
            fired, anchors = trigger_step(TriggerState(*anchor), measures, threshold)
            for column, values in zip(found.values(), (ords[fired], [key] * len(fired), measures[fired], anchors)):
                column.extend(values)
            if len(found["ord"]) >= _ROWS_OUT:
                yield pd.DataFrame(found)
                found = {c: [] for c in found}
        if found["ord"]:
            yield pd.DataFrame(found)
    return run


def segmented_firings(df: DataFrame, key: str = "car_id", order: str = "reading_id", measure: str = "distance",
                      threshold: float = 50.0, segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """The distance trigger's firings (``order, key, measure, anchor``), equal to the ordered scan.

    Records with a null key or measure are skipped; ``order`` must be integral and ``threshold`` not
    negative. Each key is cut by its own range of ``order`` into segments of about ``segment_rows``
    records, which run in parallel (see the module notes).
    """
    ship_package(df.sparkSession)
    key_type = df.schema[key].dataType.simpleString()
    rows = (df.where(F.col(measure).isNotNull() & F.col(key).isNotNull())
            .select(F.col(key).alias("key"), F.col(order).cast("long").alias("ord"),
                    F.col(measure).cast("double").alias("measure")))
    span = F.col("hi") - F.col("lo") + 1
    sizes = (rows.groupBy("key").agg(F.count("*").alias("n"), F.min("ord").alias("lo"), F.max("ord").alias("hi"))
             .withColumn("width", F.ceil(span / F.ceil(F.col("n") / segment_rows)).cast("long"))
             .select("key", "lo", "width", F.expr("(hi - lo) div width").alias("last_seg")))
    rows = rows.join(sizes, "key").select("key", F.expr("(ord - lo) div width").alias("seg"), F.lit(False).alias("head"),
                                          "ord", "measure", "last_seg")

    def by_segment(records: DataFrame, heads: DataFrame) -> DataFrame:
        """Each segment's records in one task, in order, behind the row that tells of what came before."""
        heads = heads.select("key", "seg", F.lit(True).alias("head"), F.lit(0).cast("long").alias("ord"), "measure")
        return (records.select(heads.columns).unionByName(heads).repartition("key", "seg")
                .sortWithinPartitions("key", "seg", F.desc("head"), "ord"))

    split = rows.where("last_seg > 0")
    earlier = Window.partitionBy("key").orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    tops = split.groupBy("key", "seg").agg(F.max(F.when(~F.isnan("measure"), F.col("measure"))).alias("top")).select(
        "key", "seg", F.max("top").over(earlier).alias("measure"), F.count("*").over(earlier).alias("before"))
    summaries = by_segment(split.where("seg < last_seg"), tops.where("before > 0")).mapInPandas(
        _summarise(threshold), f"key {key_type}, seg long, n long, entry double, out double")
    nothing = F.lit(None).cast("double")
    announced = tops.select("key", "seg", F.lit(0).cast("long").alias("n"), nothing.alias("entry"), nothing.alias("out"))
    anchors = (summaries.unionByName(announced).repartition("key").sortWithinPartitions("key", "seg", "n")
               .mapInPandas(_walk(threshold), f"key {key_type}, seg long, measure double"))
    fired = by_segment(rows, anchors).mapInPandas(
        _fire(threshold), f"ord long, key {key_type}, measure double, anchor double")
    return fired.toDF(order, key, measure, "anchor")


def segmented_top_speed(df: DataFrame, horizon: int, threshold: float = 50.0, key: str = "car_id",
                        order: str = "reading_id", segment_rows: int = DEFAULT_SEGMENT_ROWS,
                        bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Top-speed window (``car_id, fire_reading_id, reading_id, speed, distance, ts_ms``) from
    segmented firings and a band join on time; equal to the buffered scan.

    Records with null distance or time are skipped, as the window skips them. The join compares
    each firing with its car's records in at most two horizon-wide time buckets, so its size is the
    number of firings times the records a car sends per horizon: about one for the 10 ms horizon,
    a few dozen for ten seconds.
    """
    kept = df.where(F.col("distance").isNotNull() & F.col("ts_ms").isNotNull()).select(
        key, order, "speed", "distance", "ts_ms")
    fired = segmented_firings(kept, key, order, "distance", threshold, segment_rows)
    newest = running_agg(kept.select(key, order, "ts_ms"), key, [order], F.col("ts_ms"), "max", "_newest",
                         bucket_width)
    newest = newest.groupBy(key, order).agg(F.max("_newest").alias("_newest"))
    firings = (fired.select(key, F.col(order).alias("fire_order")).distinct()
               .join(newest.withColumnRenamed(order, "fire_order"), [key, "fire_order"]))
    cutoff = F.col("_newest") - F.lit(horizon)
    lo = F.floor((cutoff + 1) / F.lit(horizon)).cast("long")
    hi = F.floor(F.col("_newest") / F.lit(horizon)).cast("long")
    probes = firings.withColumn("_tb", F.explode(F.sequence(lo, hi)))
    cands = (kept.where(F.col("speed").isNotNull())
             .withColumn("_tb", F.floor(F.col("ts_ms") / F.lit(horizon)).cast("long")))
    matched = (probes.join(cands, [key, "_tb"])
               .where((F.col(order) <= F.col("fire_order")) & (F.col("ts_ms") > cutoff)))
    best = matched.groupBy(key, "fire_order").agg(
        F.max(F.struct(F.col("speed").alias("s"), (-F.col(order)).alias("t"), F.col(order).alias("o"),
                       F.col("distance").alias("d"), F.col("ts_ms").alias("ts"))).alias("_w"))
    out = firings.join(best, [key, "fire_order"], "left")
    return out.select(key, F.col("fire_order").alias("fire_reading_id"), F.col("_w.o").alias("reading_id"),
                      F.col("_w.s").alias("speed"), F.col("_w.d").alias("distance"), F.col("_w.ts").alias("ts_ms"))
