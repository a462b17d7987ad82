"""Running streams over all available input, with idempotent batch sinks and restarts.

``run_available`` starts a query with ``trigger(availableNow=True)``: it consumes everything present
when it starts, in as many micro-batches as the source's limits ask for, and stops. A checkpoint
folder makes it resumable: a second run continues after the last committed batch.

``BatchTable`` is a ``foreachBatch`` sink that writes every micro-batch to its own folder named by
the batch id, replacing that folder. A batch replayed after a failure rewrites the same folder, so
the table never holds a batch twice (at-least-once execution, exactly-once result).
``VersionedTable`` keeps a keyed table up to date by writing a new version per batch, derived from
the previous version and the batch (an upsert); a replayed batch derives the same version again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventide.sources.lines import format_lines


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None] | None, checkpoint: str,
                  output_mode: str = "append", fmt: str | None = None, path: str | None = None,
                  stop_after_batches: int | None = None) -> StreamingQuery:
    """Runs ``stream`` over all available input into ``sink`` (``foreachBatch``) or a file sink.

    With ``stop_after_batches`` the query is stopped once that many batches have completed, as an
    operator would stop it; running it again with the same checkpoint resumes where it stopped.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(fmt or "parquet").option("path", path)
    query = writer.trigger(availableNow=True).start()
    if stop_after_batches is None:
        query.awaitTermination()
        return query
    import time

    while query.isActive:
        done = [p for p in query.recentProgress if _input_rows(p) > 0]
        if len(done) >= stop_after_batches:
            query.stop()
            break
        time.sleep(0.05)
    query.awaitTermination()
    return query


def _input_rows(progress) -> int:
    value = getattr(progress, "numInputRows", None)
    if value is None:
        value = progress["numInputRows"]
    return int(value or 0)


class BatchTable:
    """``foreachBatch`` sink writing each micro-batch to ``<folder>/rows/batch=<id>`` (and lines).

    With ``line_cols`` it also writes one formatted text line per row to ``<folder>/lines``.
    """

    def __init__(self, folder: str, line_cols: Sequence[str] | None = None):
        self.folder = folder.rstrip("/")
        self.line_cols = list(line_cols) if line_cols else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        part = f"{self.folder}/rows/batch={batch_id}"
        batch.write.mode("overwrite").parquet(part)
        if self.line_cols:
            written = batch.sparkSession.read.schema(batch.schema).parquet(part)
            format_lines(written, self.line_cols).write.mode("overwrite").text(f"{self.folder}/lines/batch={batch_id}")

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """All rows written so far, without the batch column."""
        path = f"{self.folder}/rows"
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        out = spark.read.parquet(path)
        names = spark.createDataFrame([], schema).columns
        return out.select(*names)

    def read_lines(self, spark: SparkSession) -> DataFrame:
        path = f"{self.folder}/lines"
        if not path_exists(spark, path):
            return spark.createDataFrame([], "line string")
        return spark.read.text(path).withColumnRenamed("value", "line").select("line")


class VersionedTable:
    """A keyed table kept up to date from a stream: one new version folder per micro-batch.

    ``merge(previous, batch)`` returns the new content; ``previous`` is None for the first batch.
    Version ``n`` depends only on version ``n - 1`` and batch ``n``, so replaying batch ``n``
    rewrites the same version. Readers take the newest finished version.
    """

    def __init__(self, folder: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]):
        self.folder = folder.rstrip("/")
        self.merge = merge

    def _versions(self, spark: SparkSession) -> list[int]:
        return finished_versions(spark, self.folder)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in self._versions(spark) if v < batch_id]
        previous = spark.read.parquet(f"{self.folder}/version={earlier[-1]}") if earlier else None
        merged = self.merge(previous, batch)
        merged.write.mode("overwrite").parquet(f"{self.folder}/version={batch_id}")

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        versions = self._versions(spark) if path_exists(spark, self.folder) else []
        if not versions:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.folder}/version={versions[-1]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def finished_versions(spark: SparkSession, folder: str) -> list[int]:
    """The ``version=N`` folders that were written completely, in order.

    A folder without its ``_SUCCESS`` file is still being written, or its batch was stopped midway.
    """
    versions = [n for n in list_names(spark, folder) if n.startswith("version=")]
    return sorted(int(n.split("=")[1]) for n in versions if path_exists(spark, f"{folder}/{n}/_SUCCESS"))


def run_recoverable(stream: DataFrame, sink: Callable[[DataFrame, int], None] | None, checkpoint: str,
                    **options) -> StreamingQuery:
    """Runs ``stream`` from its checkpoint: after a stop or crash it resumes after the last
    committed batch. Exactly-once output needs a replayable source (files) and a sink that is
    idempotent per batch (``BatchTable``, ``VersionedTable`` or the file sink)."""
    return run_available(stream, sink, checkpoint, **options)


class RunningCountTable:
    """``foreachBatch`` sink: every row with the running count of its key over the whole stream.

    Within a micro-batch the running count is a skew-safe JVM window (``keyed.running_count``);
    the counts of earlier batches come from a totals table with one version per batch, so a key's
    count continues across batches and restarts, and a replayed batch recomputes the same rows and
    the same version. A hot key is spread over the order buckets of the batch, and AQE splits its
    join with the totals.
    """

    def __init__(self, folder: str, key: str, order: Sequence[str], out: str = "running_count",
                 line_cols: Sequence[str] | None = None, bucket_width: int | None = None):
        self.rows = BatchTable(f"{folder}/out", line_cols)
        self.totals = f"{folder.rstrip('/')}/totals"
        self.key, self.order, self.out = key, list(order), out
        self.bucket_width = bucket_width

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        earlier = [v for v in finished_versions(spark, self.totals) if v < batch_id]
        return spark.read.parquet(f"{self.totals}/version={earlier[-1]}") if earlier else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import functions as F

        from eventide.operators import keyed

        spark = batch.sparkSession
        batch = batch.persist()
        try:
            previous = self._previous(spark, batch_id)
            width = self.bucket_width or keyed.DEFAULT_BUCKET_WIDTH
            local = keyed.running_count(batch, self.key, self.order, "_n", width)
            counts = batch.groupBy(self.key).agg(F.count(F.lit(1)).alias("_batch"))
            if previous is None:
                rows = local.withColumn(self.out, F.col("_n"))
                totals = counts.select(self.key, F.col("_batch").alias("_seen"))
            else:
                rows = (local.join(previous, self.key, "left")
                        .withColumn(self.out, F.col("_n") + F.coalesce("_seen", F.lit(0))))
                totals = (previous.join(counts, self.key, "full")
                          .select(self.key, (F.coalesce("_seen", F.lit(0)) + F.coalesce("_batch", F.lit(0)))
                                  .alias("_seen")))
            self.rows(rows.drop("_n", "_seen"), batch_id)
            totals.write.mode("overwrite").parquet(f"{self.totals}/version={batch_id}")
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        return self.rows.read(spark, schema)


class RunningMaxByTable:
    """``foreachBatch`` sink: every row with the best row of its key so far, over the whole stream.

    "Best" is the highest ``by``, the smallest ``order`` on ties, null ``by`` never winning. Within a
    micro-batch this is the skew-safe running max-by (``keyed.running_max_by``); the leaders of
    earlier batches come from a leader table with one version per batch, joined on the key and
    combined with ``greatest``. The new version is the max-by over the old leaders and the batch,
    so a replayed batch rewrites the same rows and the same version.
    """

    def __init__(self, folder: str, key: str, by: str, order: str, payload: Sequence[str],
                 prefix: str = "leader_", line_cols: Sequence[str] | None = None, bucket_width: int | None = None):
        self.rows = BatchTable(f"{folder}/out", line_cols)
        self.leaders = f"{folder.rstrip('/')}/leaders"
        self.key, self.by, self.order, self.payload = key, by, order, [p for p in payload if p != order]
        self.prefix, self.bucket_width = prefix, bucket_width

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        earlier = [v for v in finished_versions(spark, self.leaders) if v < batch_id]
        return spark.read.parquet(f"{self.leaders}/version={earlier[-1]}") if earlier else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import functions as F

        from eventide.operators import keyed

        spark = batch.sparkSession
        batch = batch.where(F.col(self.key).isNotNull()).persist()
        try:
            width = self.bucket_width or keyed.DEFAULT_BUCKET_WIDTH
            rank = keyed._rank_struct(self.by, self.order, self.payload, True)
            local = keyed.running_agg(batch, self.key, [self.order], rank, "max", "_run", width)
            best = batch.groupBy(self.key).agg(F.max(rank).alias("_best"))
            previous = self._previous(spark, batch_id)
            if previous is None:
                rows, leaders = local.withColumn("_best", F.col("_run")), best
            else:
                prev = previous.withColumnRenamed("_best", "_prev")
                rows = local.join(prev, self.key, "left").withColumn("_best", F.greatest("_prev", "_run"))
                leaders = (prev.join(best, self.key, "full")
                           .select(self.key, F.greatest("_prev", "_best").alias("_best")))
            cols = [self.order] + self.payload
            out = rows.select(*batch.columns, *[F.col(f"_best.{c}").alias(self.prefix + c) for c in cols])
            self.rows(out, batch_id)
            leaders.write.mode("overwrite").parquet(f"{self.leaders}/version={batch_id}")
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        return self.rows.read(spark, schema)
