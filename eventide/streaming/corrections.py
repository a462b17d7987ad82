"""Totals per hour that are published when the hour is over and again whenever a late row changes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.keyed import DEFAULT_BUCKET_WIDTH, running_agg, running_count, running_sum
from eventide.streaming.runner import BatchTable, finished_versions

HOUR_US = 3_600_000_000
TOTALS = "start long, orders long, revenue long, version int, newest long"


def _plus(a: str, b: str) -> Column:
    """A sum in which null adds nothing; null if both are."""
    return F.coalesce(F.col(a) + F.col(b), F.col(a), F.col(b))


class CorrectedTotals:
    """``foreachBatch`` sink publishing each hour's number of rows and sum of ``amount``, with corrections.

    Rows arrive in the order of the number ``order``, each once; event time is the largest ``ts`` so far.
    When it reaches an hour's end, the hour's first version is published. A row for an hour already over
    publishes the next one at once.

    The state is one row per hour of event time, so it grows with the time covered and not with the rows.
    Each micro-batch derives it from the one before, so a repeated one publishes the same versions again.
    """

    def __init__(self, folder: str, ts: str, order: str, amount: str, bucket_width: int = DEFAULT_BUCKET_WIDTH):
        self.rows, self.totals = BatchTable(f"{folder}/out"), f"{folder}/totals"
        self.ts, self.order, self.amount, self.bucket_width = ts, order, amount, bucket_width

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = [v for v in finished_versions(spark, self.totals) if v < batch_id]
        old = (spark.read.schema(TOTALS).parquet(f"{self.totals}/version={done[-1]}") if done else spark.createDataFrame([], TOTALS))
        newest = old.agg(F.max("newest")).first()[0]
        rows = batch.where(F.col(self.ts).isNotNull()).select(
            F.col(self.order).alias("id"), F.unix_micros(self.ts).alias("us"), F.col(self.amount).cast("long").alias("amount"))
        rows = rows.withColumn("start", F.floor(F.col("us") / HOUR_US) * HOUR_US)
        rows = running_agg(rows, None, ["id"], F.col("us"), "max", "now", self.bucket_width)
        rows = rows.withColumn("late", F.col("start") + HOUR_US <= F.greatest("now", F.lit(newest).cast("long"))).persist()
        try:
            seen = rows.groupBy("start").agg(
                F.count_if(~F.col("late")).alias("on_time"), F.sum(F.when(~F.col("late"), F.col("amount"))).alias("on_time_sum"),
                F.count_if("late").alias("late"), F.sum(F.when(F.col("late"), F.col("amount"))).alias("late_sum"),
                F.min("id").alias("first_id"), F.max("us").alias("newest_us"))
            # The first row of any later hour ends an hour. All hours fit one task, see above.
            later = Window.orderBy(F.desc("start")).rowsBetween(Window.unboundedPreceding, -1)
            hours = (old.join(seen, "start", "full").fillna(0, ["orders", "version", "on_time", "late"])
                     .withColumn("orders", F.col("orders") + F.col("on_time")).withColumn("revenue", _plus("revenue", "on_time_sum"))
                     .withColumn("ended_by", F.min("first_id").over(later))
                     .withColumn("ends", (F.col("version") == 0) & (F.col("orders") > 0) & F.col("ended_by").isNotNull())
                     .withColumn("version", F.col("version") + F.col("ends").cast("int")))
            first = hours.where("ends").select("start", "version", "orders", "revenue", F.col("ended_by").alias("id"))
            late = running_count(rows.where("late"), "start", ["id"], "more", self.bucket_width)
            late = running_sum(late, "start", "amount", ["id"], "more_sum", self.bucket_width)
            late = late.select("start", "id", "more", "more_sum").join(hours.select("start", "version", "orders", "revenue"), "start")
            more = late.select("start", (F.col("version") + F.col("more")).cast("int").alias("version"),
                               (F.col("orders") + F.col("more")).alias("orders"), _plus("revenue", "more_sum").alias("revenue"), "id")
            self.rows(first.unionByName(more).withColumn("start", F.timestamp_micros("start")), batch_id)
            hours.select("start", (F.col("orders") + F.col("late")).alias("orders"), _plus("revenue", "late_sum").alias("revenue"),
                         (F.col("version") + F.col("late")).cast("int").alias("version"), F.greatest("newest", "newest_us").alias("newest")
                         ).write.mode("overwrite").parquet(f"{self.totals}/version={batch_id}")
        finally:
            rows.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All versions published so far: the hour's start, version, rows, sum, and the row that caused it."""
        return self.rows.read(spark, "start timestamp, version int, orders long, revenue long, id long")
