"""Keyed aggregates and their running (per-record) forms.

Keyed aggregates are plain ``groupBy`` aggregations, so Spark combines partially on the map side
before the shuffle. The running forms emit one row per input record, like a keyed stream that
reports after every record.

Running aggregates are skew-safe. A plain ``Window.partitionBy(key)`` puts every record of a hot key
into one task. Here the order column is cut into buckets of ``bucket_width``: each bucket gets a
local running value (a window over ``(key, bucket)``), and a small table of per-bucket totals gives
each bucket the offset of all earlier buckets of its key. No task holds more than one bucket of one
key, however hot the key is, and the offsets are combined in two levels (groups of buckets, then
buckets within a group), so the small tables stay small per task too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.session import ship_package

# Order values per bucket of a running aggregate: big enough that the bucket table stays small,
# small enough that one bucket of one key fits a task.
DEFAULT_BUCKET_WIDTH = 1 << 20
# Buckets per group when bucket offsets are combined in two levels.
DEFAULT_FANOUT = 1024
# A task that reduces records passes its states on from this many on.
REDUCED_KEYS = 100_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _names(keys: str | Sequence[str] | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def key_by(df: DataFrame, name: str, key: Column) -> DataFrame:
    """Adds a user-computed grouping key; any column expression will do, Spark plans the shuffle."""
    return df.withColumn(name, key)


def group_count(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Counts the non-null values of ``col`` per exact value; the null group has count 0."""
    return df.groupBy(col).agg(F.count(col).alias(out))


def keyed_sum(df: DataFrame, key: str | Sequence[str], value: str | Column, out: str = "sum") -> DataFrame:
    """Sum of ``value`` per key as a 64-bit integer (null when a key has no non-null value)."""
    return df.groupBy(*_names(key)).agg(F.sum(_col(value)).cast("long").alias(out))


def _rank_struct(by: str, order: str, payload: Sequence[str], first: bool) -> Column:
    """Orderable record: highest ``by`` wins, then the smallest (or largest) ``order``.

    Rows whose ``by`` is null give a null struct, so they never win a maximum.
    """
    tie = -F.col(order) if first else F.col(order)
    fields = [F.col(by).alias("_by"), tie.alias("_tie"), F.col(order).alias(order)]
    fields += [F.col(p).alias(p) for p in payload if p != order]
    return F.when(F.col(by).isNotNull(), F.struct(*fields))


def keyed_max_by(df: DataFrame, key: str | Sequence[str], by: str, order: str,
                 payload: Sequence[str], first: bool = True) -> DataFrame:
    """The whole record holding each key's highest ``by``; the earliest ``order`` wins a tie.

    ``max_by`` promises no tie rule, so the maximum is taken over ``(by, -order, payload)``.
    A key whose ``by`` values are all null keeps a row with null payload.
    """
    keys = _names(key)
    best = F.max(_rank_struct(by, order, payload, first)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    cols = [order] + [p for p in payload if p != order]
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def _prefix(agg, value: str, keys: list[str], order: str) -> Column:
    """The aggregate of ``value`` over the earlier rows of the key (exclusive prefix)."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return agg(value).over(w)


def _combine(kind: str, a: str | Column, b: str | Column) -> Column:
    """Two partial running values: a null-aware sum, or the greater."""
    a, b = _col(a), _col(b)
    if kind == "sum":
        return F.when(a.isNotNull() | b.isNotNull(), F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    return F.greatest(a, b)


def running_agg(df: DataFrame, keys: str | Sequence[str] | None, order: Sequence[str],
                value: Column, kind: str, out: str, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Adds ``out``: the running ``kind`` ('sum' or 'max') of ``value`` per key in ``order``.

    Rows are ordered by ``order`` (its first column numeric; it also defines the buckets) and ties
    take consecutive values, so two copies of a record take two successive sums. Nulls add nothing;
    the value is null until a non-null one has been seen.

    A bucket's offset (the aggregate of all earlier buckets of its key) is built in two levels:
    over groups of ``fanout`` buckets, then within a group, so no window ever holds more than
    ``fanout`` buckets or one row per group.
    """
    agg = {"sum": F.sum, "max": F.max}[kind]
    keys = _names(keys)
    bucket = F.floor(F.col(order[0]) / F.lit(bucket_width)).cast("long")
    x = df.withColumn("_value", value).withColumn("_bucket", bucket)

    # Bucket totals are a separate partial aggregation: it reads only the key, order and value
    # columns and shuffles one row per (key, bucket) and task, not the rows themselves.
    totals = (x.groupBy(*keys, "_bucket").agg(agg("_value").alias("_total"))
              .withColumn("_group", F.floor(F.col("_bucket") / F.lit(fanout)).cast("long")))
    inner = totals.withColumn("_inner", _prefix(agg, "_total", keys + ["_group"], "_bucket"))
    groups = totals.groupBy(*keys, "_group").agg(agg("_total").alias("_gtotal"))
    groups = groups.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)], F.col("_group").alias("_gg"),
                           _prefix(agg, "_gtotal", keys, "_group").alias("_outer"))
    gcond = [inner[k].eqNullSafe(groups[f"_g{i}"]) for i, k in enumerate(keys)]
    gcond.append(inner["_group"] == groups["_gg"])
    offsets = inner.join(groups, gcond, "left").select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_bucket").alias("_kb"),
        _combine(kind, "_outer", "_inner").alias("_offset"))

    local_w = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = x.withColumn("_local", agg("_value").over(local_w))

    cond = [local[k].eqNullSafe(offsets[f"_k{i}"]) for i, k in enumerate(keys)]
    cond.append(local["_bucket"] == offsets["_kb"])
    joined = local.join(offsets, cond, "left")
    drop = ["_value", "_bucket", "_kb", "_offset", "_local"] + [f"_k{i}" for i in range(len(keys))]
    return joined.withColumn(out, _combine(kind, "_offset", "_local")).drop(*drop)


def running_sum(df: DataFrame, key: str | Sequence[str] | None, value: str | Column, order: Sequence[str],
                out: str = "running_sum", bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The per-key sum so far, for every record, as a 64-bit integer for integral values."""
    return running_agg(df, key, order, _col(value), "sum", out, bucket_width)


def running_count(df: DataFrame, key: str | Sequence[str] | None, order: Sequence[str],
                  out: str = "running_count", bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The number of records of the key at or before each record."""
    return running_agg(df, key, order, F.lit(1).cast("long"), "sum", out, bucket_width)


def running_max_by(df: DataFrame, key: str | Sequence[str], by: str, order: str, payload: Sequence[str],
                   prefix: str = "leader_", first: bool = True,
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """For every record, the best record of its key so far (``keyed_max_by`` over a running frame).

    Adds ``prefix + c`` for ``order`` and every payload column; they are null while no record of
    the key has a non-null ``by``.
    """
    res = running_agg(df, key, [order], _rank_struct(by, order, payload, first), "max", "_best",
                      bucket_width)
    cols = [order] + [p for p in payload if p != order]
    return res.select("*", *[F.col(f"_best.{c}").alias(prefix + c) for c in cols]).drop("_best")


def odometer(df: DataFrame, key: str, speed: str, order: str, out: str = "odometer_m",
             bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Cumulative metres per key, one second of travel at ``speed`` km/h per record.

    Integer speeds are summed exactly and divided by 3.6 once, so the result does not depend on
    how the records are split.
    """
    res = running_agg(df, key, [order], F.col(speed).cast("long"), "sum", "_speed_sum", bucket_width)
    return res.withColumn(out, F.col("_speed_sum") / F.lit(3.6)).drop("_speed_sum")


def keyed_reduce(df: DataFrame, key: str, lift: Callable[[pd.DataFrame], pd.DataFrame],
                 combine: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Folds each key's records with a user-supplied associative, commutative reduce.

    ``lift`` turns a pandas batch of input rows into state rows (``key`` plus the state columns of
    ``schema``). ``combine`` merges state rows into one row per key, for any number of keys at once.
    Each partition is reduced as its Arrow batches stream by, so only one state row per key and
    partition is shuffled; after hash-partitioning the states by key, a second pass merges them,
    again one vectorized ``combine`` per batch rather than one Python call per key. The first pass
    passes its states on once they are many, and the second reads them sorted and carries one key
    from batch to batch, so neither holds all keys.
    """
    def partial(batches):
        acc = None
        for pdf in batches:
            part = combine(lift(pdf))
            acc = part if acc is None else combine(pd.concat([acc, part], ignore_index=True))
            if len(acc) >= REDUCED_KEYS:
                yield acc
                acc = None
        if acc is not None:
            yield acc

    def final(batches):
        carried = None
        for pdf in batches:
            if not len(pdf):
                continue
            last = pdf[key].iloc[-1]
            merged = combine(pdf if carried is None else pd.concat([carried, pdf], ignore_index=True))
            open_key = merged[key].isna() if pd.isna(last) else merged[key] == last
            carried = merged[open_key]
            yield merged[~open_key]
        if carried is not None:
            yield carried

    ship_package(df.sparkSession)
    states = df.mapInPandas(partial, schema)
    return states.repartition(key).sortWithinPartitions(key).mapInPandas(final, schema)
