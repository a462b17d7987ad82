"""Rows that arrive out of order, turned into one feed in event-time order on the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.keyed import DEFAULT_BUCKET_WIDTH, running_agg
from eventide.operators.timeops import sort_positions
from eventide.streaming.runner import finished_versions


class OrderedFeed:
    """``foreachBatch`` sink with a feed in event-time order and a table of the rows that came too late.

    ``ts`` is an integer time and ``order`` the number in whose order rows arrive. A row is late if it is
    more than ``delay`` older than the newest row before it, or has no time. Every other row waits until
    event time is ``delay`` past it: nothing that still comes can then precede it, so its place is final.

    Below ``folder`` lie ``feed`` and ``late``, one part per micro-batch, and what the next one goes on
    from: the waiting rows, the newest time and the length of the feed. ``progress`` is written last, and
    a micro-batch starts from the one before it, so a repeated one writes the same parts again. Only the
    rows of the last ``delay`` wait, however long the stream is.
    """

    def __init__(self, folder: str, ts: str, order: str, delay: int, bucket_width: int = DEFAULT_BUCKET_WIDTH):
        self.folder, self.ts, self.order, self.delay, self.bucket_width = folder.rstrip("/"), ts, order, delay, bucket_width

    def _last(self, spark: SparkSession, before: int | None = None) -> tuple[int, int | None, int]:
        """The last finished micro-batch (-1: none), the newest time and the length of the feed after it."""
        done = [v for v in finished_versions(spark, f"{self.folder}/progress") if before is None or v < before]
        if not done:
            return -1, None, 0
        return done[-1], *spark.read.parquet(f"{self.folder}/progress/version={done[-1]}").select("newest", "length").first()

    def _placed(self, rows: DataFrame, length: int) -> DataFrame:
        """``rows`` in order, with the places that follow the first ``length``."""
        placed = sort_positions(rows, [F.col(self.ts), F.col(self.order)])
        return placed.withColumn("position", F.col("position") + length)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last, newest, length = self._last(spark, batch_id)
        top = F.greatest("_newest", F.lit(newest).cast("long"))
        marked = running_agg(batch, None, [self.order], F.col(self.ts), "max", "_newest", self.bucket_width)
        marked = marked.withColumn("_late", F.coalesce(F.col(self.ts) < top - self.delay, F.lit(True))).drop("_newest").persist()
        try:
            newest = marked.agg(F.greatest(F.max(self.ts), F.lit(newest).cast("long"))).first()[0]
            marked.where("_late").drop("_late").write.mode("overwrite").parquet(f"{self.folder}/late/batch={batch_id}")
            waiting = marked.where("NOT _late").drop("_late")
            if last >= 0:
                waiting = waiting.unionByName(spark.read.schema(batch.schema).parquet(f"{self.folder}/waiting/version={last}"))
            final = F.col(self.ts) <= F.lit(newest).cast("long") - self.delay
            part = f"{self.folder}/feed/batch={batch_id}"
            self._placed(waiting.where(final), length).write.mode("overwrite").parquet(part)
            waiting.where(~final).write.mode("overwrite").parquet(f"{self.folder}/waiting/version={batch_id}")
            length += spark.read.parquet(part).count()
            spark.range(1).select(F.lit(newest).cast("long").alias("newest"), F.lit(length).cast("long").alias("length")).write.mode(
                "overwrite").parquet(f"{self.folder}/progress/version={batch_id}")
        finally:
            marked.unpersist()

    def _parts(self, spark: SparkSession, outlet: str, schema: str, last: int) -> DataFrame:
        """The parts of finished micro-batches; one that was stopped midway is left out."""
        parts = spark.read.schema(f"{schema}, batch int").parquet(f"{self.folder}/{outlet}")
        return parts.where(F.col("batch") <= last).drop("batch")

    def read_feed(self, spark: SparkSession, schema: str) -> DataFrame:
        """The rows whose ``position`` in the feed is final."""
        last = self._last(spark)[0]
        schema = f"{schema}, position long"
        return spark.createDataFrame([], schema) if last < 0 else self._parts(spark, "feed", schema, last)

    def read_late(self, spark: SparkSession, schema: str) -> DataFrame:
        """The rows that came too late or have no time."""
        last = self._last(spark)[0]
        return spark.createDataFrame([], schema) if last < 0 else self._parts(spark, "late", schema, last)

    def read_waiting(self, spark: SparkSession, schema: str) -> DataFrame:
        """The rows still waiting, with the ``position`` that each gets if the input ends here."""
        last, _, length = self._last(spark)
        if last < 0:
            return spark.createDataFrame([], f"{schema}, position long")
        return self._placed(spark.read.schema(schema).parquet(f"{self.folder}/waiting/version={last}"), length)
