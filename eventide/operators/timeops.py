"""Event-time operators: event time, windows, late rows, watermarks, sessions, gaps, frames, order.

Everything keyed by time is bucketed so that no task holds all rows of a hot key:

- trailing frames copy only the rows near a bucket's end into the next bucket, so every row's
  frame is complete inside one ``(key, bucket)`` window;
- sessions and gaps look across bucket edges through a small per-bucket table of first and last
  times;
- the global running maximum behind late rows is a running aggregate over order buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.keyed import DEFAULT_BUCKET_WIDTH, running_agg


def with_event_time(df: DataFrame, ts_ms: str, out: str = "event_ts", delay: str | None = None) -> DataFrame:
    """Adds ``out``, the instant ``ts_ms`` milliseconds after the epoch, and optionally a watermark.

    With ``delay`` (``"0 seconds"`` for ascending times) the stream tracks event-time progress, so
    stateful operators downstream can drop late rows and close windows.
    """
    res = df.withColumn(out, F.timestamp_millis(F.col(ts_ms)))
    return res.withWatermark(out, delay) if delay is not None else res


def with_processing_time(df: DataFrame, out: str = "ingest_ts") -> DataFrame:
    """Appends the wall-clock time of processing as the last column, one value per micro-batch."""
    return df.withColumn(out, F.current_timestamp())


def window_agg(df: DataFrame, keys: Sequence[str], ts: str, size: str, aggs: Sequence[Column],
               slide: str | None = None) -> DataFrame:
    """Aggregates per key and tumbling (or sliding, with ``slide``) event-time window.

    Windows start at multiples of the slide since the epoch. The result has ``window_start`` and
    ``window_end`` plus the aggregates.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    return out.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *[c for c in out.columns if c not in set(keys) | {"_w"}])


def session_agg(df: DataFrame, keys: Sequence[str], ts: str, gap: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per key and event-time session (a new session after ``gap`` without rows)."""
    out = df.groupBy(*keys, F.session_window(ts, gap).alias("_s")).agg(*aggs)
    return out.select(*keys, F.col("_s.start").alias("session_start"), F.col("_s.end").alias("session_end"),
                      *[c for c in out.columns if c not in set(keys) | {"_s"}])


def late_rows(df: DataFrame, ts: str, order: str, delay: int = 0, out_max: str = "max_prev_ts",
              out_late: str = "lateness_ms", bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Rows that arrive behind the watermark: older, by more than ``delay``, than an earlier row.

    Arrival order is ``order``. The watermark is the running maximum of ``ts`` over the whole input,
    computed per order bucket with offsets from earlier buckets, so no single task sees every row.
    Including the row itself (and its copies) in the maximum changes nothing for rows that are late.
    """
    x = df.where(F.col(ts).isNotNull())
    marked = running_agg(x, None, [order], F.col(ts), "max", out_max, bucket_width)
    late = marked.where(F.col(out_max) - F.lit(delay) > F.col(ts))
    return late.withColumn(out_late, F.col(out_max) - F.col(ts))


def source_watermarks(df: DataFrame, source: str, ts: str, out_max: str = "max_ts_ms",
                      out_combined: str = "combined_ms") -> DataFrame:
    """Event-time progress per source, and the combined watermark: the minimum across sources."""
    per = df.groupBy(source).agg(F.max(ts).alias(out_max))
    combined = per.select(F.min(out_max)).scalar()
    return per.withColumn(out_combined, combined)


def _time_bucket(ts: str, width: int) -> Column:
    return F.floor(F.col(ts) / F.lit(width)).cast("long")


def sessions(df: DataFrame, key: str, ts: str, gap: int, bucket_width: int = 3_600_000,
             sums: Mapping[str, Column] | None = None, tops: Mapping[str, Column] | None = None) -> DataFrame:
    """Sessions per key: rows sorted by ``ts``, a new session after a gap greater than ``gap``.

    Returns ``key, first_ts, last_ts, readings``, then the sum of each column of ``sums`` and the highest
    value of each of ``tops`` over the session's rows. Rows of one slot of ``gap`` are never a gap apart,
    so each slot is first reduced to a row. The gap before the first slot of a time bucket comes from the
    last time of the key's previous bucket, and the session start is a running maximum over time buckets.
    """
    extra = [(F.sum, name, column) for name, column in (sums or {}).items()] + [(F.max, name, column) for name, column in (tops or {}).items()]
    slots = (df.where(F.col(ts).isNotNull()).groupBy(key, _time_bucket(ts, max(gap, 1)).alias("_slot"))
             .agg(F.min(ts).alias("_from"), F.max(ts).alias("_to"), F.count(F.lit(1)).alias("_n"),
                  *[agg(column).alias(name) for agg, name, column in extra])
             .withColumn("_b", _time_bucket("_from", bucket_width)))
    edges = slots.groupBy(key, "_b").agg(F.max("_to").alias("_last"))
    edges = edges.select(F.col(key).alias("_ek"), F.col("_b").alias("_eb"),
                         F.lag("_last").over(Window.partitionBy(key).orderBy("_b")).alias("_prev_last"))
    prev = F.lag("_to").over(Window.partitionBy(key, "_b").orderBy("_from"))
    with_prev = slots.join(edges, (slots[key] == edges["_ek"]) & (slots["_b"] == edges["_eb"]), "left")
    with_prev = with_prev.withColumn("_prev", F.coalesce(prev, F.col("_prev_last")))
    start = F.when(F.col("_prev").isNull() | (F.col("_from") - F.col("_prev") > F.lit(gap)), F.col("_from"))
    names = [name for _, name, _ in extra]
    starts = with_prev.select(key, "_from", "_to", "_n", *names, start.alias("_start"))
    tagged = running_agg(starts, key, ["_from"], F.col("_start"), "max", "_session", bucket_width)
    return (tagged.groupBy(key, "_session")
            .agg(F.max("_to").alias("last_ts"), F.sum("_n").cast("long").alias("readings"), *[agg(name).alias(name) for agg, name, _ in extra])
            .select(key, F.col("_session").alias("first_ts"), "last_ts", "readings", *names))


def idle_gaps(df: DataFrame, key: str, ts: str, gap: int, bucket_width: int = 3_600_000) -> DataFrame:
    """Consecutive distinct times of a key more than ``gap`` apart: ``key, gap_start, gap_end, gap``.

    The successor of a bucket's last time is the first time of the key's next non-empty bucket.
    """
    pts = (df.where(F.col(ts).isNotNull()).select(key, ts).distinct()
           .withColumn("_b", _time_bucket(ts, bucket_width)))
    edges = pts.groupBy(key, "_b").agg(F.min(ts).alias("_first"))
    edges = edges.select(F.col(key).alias("_ek"), F.col("_b").alias("_eb"),
                         F.lead("_first").over(Window.partitionBy(key).orderBy("_b")).alias("_next_first"))
    nxt = F.lead(ts).over(Window.partitionBy(key, "_b").orderBy(ts))
    joined = pts.join(edges, (pts[key] == edges["_ek"]) & (pts["_b"] == edges["_eb"]), "left")
    paired = joined.select(key, F.col(ts).alias("gap_start"),
                           F.coalesce(nxt, F.col("_next_first")).alias("gap_end"))
    return (paired.withColumn("gap", F.col("gap_end") - F.col("gap_start"))
            .where(F.col("gap") > F.lit(gap)))


def trailing_frame(df: DataFrame, key: str, ts: str, lower: int, aggs: Mapping[str, Column],
                   bucket_width: int | None = None) -> DataFrame:
    """Adds aggregates over each row's frame: rows of its key with ``ts - lower <= t <= ts``.

    Rows with null ``ts`` are left out. Time is cut into buckets of ``bucket_width`` (default ten
    frames); rows within ``lower`` of a bucket's end are also copied into the next bucket as
    context, so each ``(key, bucket)`` window sees every frame of its own rows completely. Only
    about ``lower / bucket_width`` of the rows are copied.
    """
    width = bucket_width or max(10 * lower, 1)
    if width < lower:
        raise ValueError("bucket_width must be at least the frame length")
    own = (df.where(F.col(ts).isNotNull()).withColumn("_b", _time_bucket(ts, width))
           .withColumn("_own", F.lit(True)))
    edge = (F.col("_b") + 1) * F.lit(width) - F.lit(lower)
    context = own.where(F.col(ts) >= edge).withColumn("_b", F.col("_b") + 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy(key, "_b").orderBy(ts).rangeBetween(-lower, 0)
    framed = own.unionByName(context).select("*", *[agg.over(w).alias(name) for name, agg in aggs.items()])
    return framed.where(F.col("_own")).drop("_b", "_own")


def sort_positions(df: DataFrame, order: Sequence[Column], out: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Adds the 1-based place of every row in a total ``order``, rows sorted by it.

    The rows are range-partitioned on ``order`` (Spark samples the keys, so a hot value is split
    by the later sort keys), numbered within each partition, and checkpointed so the numbering is
    fixed. A table with one row per partition, broadcast because its size is the partition count,
    turns partition-local numbers into global ones.
    """
    spark = df.sparkSession
    from eventide.session import work_dir

    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = (ordered.withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_off") + local + 1).drop("_pid", "_mid", "_off"))


def over_time(df: DataFrame, key: str, ts: str, preceding: int, aggs: Mapping[str, Column],
              bucket_width: int | None = None) -> DataFrame:
    """OVER aggregation ordered by an integer time: each row's frame is ``[ts - preceding, ts]``.

    Same as ``trailing_frame``; the name follows SQL's ``OVER (... RANGE BETWEEN n PRECEDING ...)``.
    """
    return trailing_frame(df, key, ts, preceding, aggs, bucket_width)


def trailing_max_by(df: DataFrame, key: str, ts: str, by: str, order: str, horizon: int,
                    payload: Sequence[str] = (), prefix: str = "top_", bucket_width: int | None = None) -> DataFrame:
    """For every row, the row of its key with the highest ``by`` among those with
    ``ts - horizon < t <= ts`` (integer times), the smallest ``order`` winning ties.

    Adds ``prefix + order`` and ``prefix + by`` (and the payload columns); null ``by`` never wins.
    """
    fields = [F.col(by).alias("_by"), (-F.col(order)).alias("_tie"), F.col(order).alias(order)]
    fields += [F.col(c).alias(c) for c in payload if c not in (by, order)]
    if by != order:
        fields.append(F.col(by).alias(f"_{by}"))
    best = F.max(F.when(F.col(by).isNotNull(), F.struct(*fields)))
    out = trailing_frame(df, key, ts, horizon - 1, {"_best": best}, bucket_width)
    cols = [F.col(f"_best.{order}").alias(prefix + order), F.col("_best._by").alias(prefix + by)]
    cols += [F.col(f"_best.{c}").alias(prefix + c) for c in payload if c not in (by, order)]
    return out.select(*[c for c in out.columns if c != "_best"], *cols)


def sort_by_time(df: DataFrame, ts: str, *then: str, out: str = "position") -> DataFrame:
    """All rows sorted by ``ts`` (nulls last) and then ``then``, with a 1-based ``out`` position."""
    order = [F.col(ts).asc_nulls_last()] + [F.col(c).asc() for c in then]
    return sort_positions(df, order, out)


def combined_watermark(df: DataFrame, source: str, ts: str) -> DataFrame:
    """Event-time progress of several inputs: newest time per source, and their minimum."""
    return source_watermarks(df, source, ts)
