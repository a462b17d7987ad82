"""Time-band joins: pairs with equal keys whose times lie within a band of each other.

An equi-join on the key alone would compare every row of a hot key with every other row of it. The
band join adds a time bucket of the band's width to the join key: each right row is copied into its
own bucket and both neighbours, so each pair is found exactly once in one ``(key, bucket)`` group,
and only rows less than three band widths apart are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str,
              width: int) -> DataFrame:
    """Inner join on ``left_key == right_key`` and ``|right_ts - left_ts| <= width`` (integer times).

    Null keys and null times never match. Repeated rows on either side multiply the pairs. Both sides
    are shuffled: Spark would judge the right one by its size before the copies and might broadcast it.
    """
    lb = left.where(F.col(left_key).isNotNull() & F.col(left_ts).isNotNull()).withColumn(
        "_band", F.floor(F.col(left_ts) / F.lit(width)).cast("long"))
    rb = right.where(F.col(right_key).isNotNull() & F.col(right_ts).isNotNull()).withColumn(
        "_rband", F.explode(F.sequence(F.floor(F.col(right_ts) / F.lit(width)).cast("long") - 1,
                                       F.floor(F.col(right_ts) / F.lit(width)).cast("long") + 1))).hint("merge")
    cond = ((lb[left_key] == rb[right_key]) & (lb["_band"] == rb["_rband"])
            & (F.abs(rb[right_ts] - lb[left_ts]) <= F.lit(width)))
    return lb.join(rb, cond, "inner").drop("_band", "_rband")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_time: str,
                  right_time: str, lower: str, upper: str, left_delay: str, right_delay: str,
                  bucket_seconds: int | None = None) -> DataFrame:
    """Stream-stream (or table) join on the key and ``left_time + lower <= right_time <= left_time + upper``.

    Both sides carry watermarks (``left_delay``, ``right_delay``), so Spark can drop buffered rows
    that can no longer match and the join state stays bounded. ``lower`` and ``upper`` are interval
    strings such as ``"-1 second"``. With ``bucket_seconds`` (at least the band's width), the join key
    also carries a time bucket, the right side copied into neighbouring buckets, so the state for a
    hot key is split by time as well.
    """
    lw = left.withWatermark(left_time, left_delay)
    rw = right.withWatermark(right_time, right_delay)
    cond = ((lw[left_key] == rw[right_key])
            & (rw[right_time] >= lw[left_time] + F.expr(f"INTERVAL {lower}"))
            & (rw[right_time] <= lw[left_time] + F.expr(f"INTERVAL {upper}")))
    if bucket_seconds:
        lw = lw.withColumn("_band", F.floor(F.unix_seconds(F.col(left_time)) / F.lit(bucket_seconds)).cast("long"))
        rband = F.floor(F.unix_seconds(F.col(right_time)) / F.lit(bucket_seconds)).cast("long")
        rw = rw.withColumn("_rband", F.explode(F.sequence(rband - 1, rband + 1))).hint("merge")
        cond = ((lw[left_key] == rw[right_key]) & (lw["_band"] == rw["_rband"])
                & (rw[right_time] >= lw[left_time] + F.expr(f"INTERVAL {lower}"))
                & (rw[right_time] <= lw[left_time] + F.expr(f"INTERVAL {upper}")))
        return lw.join(rw, cond, "inner").drop("_band", "_rband")
    return lw.join(rw, cond, "inner")
