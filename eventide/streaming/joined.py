"""Two streams joined on close event times, with only the latest rows kept between micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.streaming.runner import BatchTable, finished_versions


def both_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two streams as one with the columns ``left`` and ``right``, of which each row has one."""
    return left.select(F.struct("*").alias("left")).unionByName(right.select(F.struct("*").alias("right")), allowMissingColumns=True)


class JoinedPairs:
    """``foreachBatch`` sink over ``both_sides`` that writes every pair found by ``join``, each once.

    A micro-batch is joined as tables are, in itself and with the rows kept from earlier ones. The
    watermark of a side is its newest time less ``delay``. Rows more than ``reach`` behind the older of
    both watermarks are not kept, so however long the streams are, only the latest rows wait. ``times``
    names the integer times of the two sides; ``delay`` and ``reach`` have their unit.

    Below ``folder`` lie ``rows``, one part per micro-batch, and the versions of ``kept`` and ``newest``.
    ``newest`` is written last, and a repeated micro-batch starts from the version before it.
    """

    def __init__(self, folder: str, join: Callable[[DataFrame, DataFrame], DataFrame], times: Sequence[str], reach: int, delay: int):
        self.folder, self.join, self.reach, self.delay = folder.rstrip("/"), join, reach, delay
        self.times = {"left": times[0], "right": times[1]}
        self.out = BatchTable(folder)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = max((v for v in finished_versions(spark, f"{self.folder}/newest") if v < batch_id), default=None)
        rows = batch.withColumn("new", F.lit(True))
        newest = batch.select(*[F.col(f"{side}.{ts}").alias(side) for side, ts in self.times.items()])
        if last is not None:
            kept = spark.read.schema(batch.schema).parquet(f"{self.folder}/kept/version={last}")
            rows = rows.unionByName(kept.withColumn("new", F.lit(False)))
            newest = newest.unionByName(spark.read.schema(newest.schema).parquet(f"{self.folder}/newest/version={last}"))
        left, right = [rows.where(F.col(side).isNotNull()).select(f"{side}.*", F.col("new").alias(f"new_{side}")) for side in self.times]
        self.out(self.join(left, right).where("new_left OR new_right").drop("new_left", "new_right"), batch_id)

        tops = newest.agg(*[F.max(side).alias(side) for side in self.times]).first()
        if None not in tops:  # until both sides have rows, all may still find a partner
            time = F.coalesce(*[F.col(f"{side}.{ts}") for side, ts in self.times.items()])
            rows = rows.where(time >= min(tops) - self.delay - self.reach)
        rows.drop("new").write.mode("overwrite").parquet(f"{self.folder}/kept/version={batch_id}")
        known = [F.lit(top).cast("long").alias(side) for side, top in tops.asDict().items()]
        spark.range(1).select(*known).write.mode("overwrite").parquet(f"{self.folder}/newest/version={batch_id}")

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """All pairs written so far."""
        return self.out.read(spark, schema)
