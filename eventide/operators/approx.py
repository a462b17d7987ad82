"""Distinct counts and quantiles per key, built on Spark's mergeable aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_count(df: DataFrame, key: str, col: str, out: str = "distinct", exact: bool = True,
                   rsd: float = 0.01) -> DataFrame:
    """Number of distinct non-null ``col`` values per ``key`` (null keys are left out).

    ``exact=True`` de-duplicates ``(key, col)`` pairs in a first aggregation, which spreads a hot
    key over all tasks, then counts per key; the result is exact at any size. ``exact=False``
    merges HyperLogLog++ sketches instead (relative standard error ``rsd``), shuffling one small
    sketch per key and task.
    """
    rows = df.where(F.col(key).isNotNull())
    if not exact:
        return rows.groupBy(key).agg(F.approx_count_distinct(col, rsd).cast("long").alias(out))
    pairs = rows.select(key, col).distinct()
    return pairs.groupBy(key).agg(F.count(col).alias(out))


def quantiles(df: DataFrame, key: str, col: str, probs: Sequence[float], names: Sequence[str],
              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the non-null ``col`` per key, each a value that occurs.

    ``percentile_approx`` keeps a mergeable quantile summary per key and task, so the shuffle holds
    one summary per key and partition. The rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx(col, list(probs), accuracy)
    out = df.where(F.col(col).isNotNull()).groupBy(key).agg(q.alias("_q"))
    return out.select(key, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
