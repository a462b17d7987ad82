"""Stays inside an area, from position fixes of which single ones may be wrong."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.keyed import running_agg, running_count
from eventide.session import run_dir
from eventide.sources.tables import written

BUCKET_MS = 3_600_000


def with_next(df: DataFrame, key: str, order: Sequence[str], value: Column, out: str, bucket_width: int = BUCKET_MS) -> DataFrame:
    """Adds ``out``, the ``value`` of the key's next row in ``order``; null for its last row.

    ``value`` is never null and ``order`` starts with an integer time. Rows are compared within stretches of
    ``bucket_width``; what follows a stretch is the first row of the key's next one. So a busy key is many groups.
    """
    parts = df.withColumn("_part", F.floor(F.col(order[0]) / bucket_width)).withColumn("_value", value)
    first = parts.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_before")).agg(F.min(F.struct(*order, "_value"))["_value"].alias("_first"))
    after = first.withColumn("_after", F.lead("_first").over(Window.partitionBy("_key").orderBy("_before"))).drop("_first")
    own = F.lead("_value").over(Window.partitionBy(key, "_part").orderBy(*order))
    both = parts.withColumn("_own", own).join(after, (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_before")), "left")
    return both.withColumn(out, F.coalesce("_own", "_after")).drop("_part", "_value", "_key", "_before", "_own", "_after")


def visits(fixes: DataFrame, key: str, ts: str, order: str, inside: Column, bucket_width: int = BUCKET_MS) -> DataFrame:
    """Each key's visits: from the first of two fixes in a row that are ``inside`` to the first of two outside.

    ``fixes`` holds every fix once and ``inside`` is never null. Columns: the key, ``visit`` from 1 in time
    order, ``enter_ms``, ``leave_ms`` (null: still inside), ``fixes`` inside and ``strays`` outside during it.

    A fix counts as sure if the next one agrees with it. A key is inside at a fix if the last sure fix was. All
    fixes of one visit then have the same last sure fix outside, which makes a visit a plain group.
    """
    rows = fixes.select(key, F.col(ts).alias("_ts"), F.col(order).alias("_id"), inside.alias("_in"))
    # Every step below reads its input several times, so what goes into it is written once.
    folder = run_dir(fixes.sparkSession, "visits")
    rows = written(with_next(written(rows, f"{folder}/fixes"), key, ["_ts", "_id"], F.col("_in"), "_next_in", bucket_width), f"{folder}/pairs")
    place = F.struct("_ts", "_id")
    for name, side in (("_last_in", F.col("_in")), ("_last_out", ~F.col("_in"))):
        rows = running_agg(rows, key, ["_ts", "_id"], F.when(side & (F.col("_in") == F.col("_next_in")), place), "max", name, bucket_width)
    within = F.coalesce(F.col("_last_in") > F.col("_last_out"), F.col("_last_in").isNotNull())
    spells = (rows.where("_last_in IS NOT NULL OR _last_out IS NOT NULL").withColumn("_within", within)
              .groupBy(key, "_within", F.when(F.col("_within"), F.col("_last_out")).otherwise(F.col("_last_in")).alias("_since"))
              .agg(F.min(place).alias("_start"), F.count_if("_in").alias("fixes"), F.count_if(~F.col("_in")).alias("strays"))
              .select(key, "_within", F.col("_start._ts").alias("enter_ms"), F.col("_start._id").alias("_id"), "fixes", "strays"))
    # Spells inside and outside take turns.
    spells = with_next(written(spells, f"{folder}/spells"), key, ["enter_ms", "_id"], F.col("enter_ms"), "leave_ms", bucket_width).where("_within")
    numbered = running_count(spells, key, ["enter_ms", "_id"], "visit", bucket_width)
    return numbered.select(key, F.col("visit").cast("int").alias("visit"), "enter_ms", "leave_ms", "fixes", "strays")
