"""Stream jobs: the tables read as file streams, run over all available input, results read back.

Every job gets a fresh folder under the work folder (``spark.checkpoint.dir``) for its checkpoint and
its sink. The returned DataFrame reads back what the sink wrote. Jobs that take ``folder`` go on from
their checkpoint when given the same one again, with the files that are new since; ``max_files`` bounds
the files of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import keyed, rows, text, timeops
from eventide.plans import order_jobs
from eventide.session import run_dir
from eventide.sources import concurrent, stream
from eventide.streaming import stateful
from eventide.streaming.joined import JoinedPairs, both_sides
from eventide.streaming.runner import (BatchTable, RunningCountTable, RunningMaxByTable, VersionedTable,
                                       run_available)

READING_COLS = ["reading_id", "car_id", "speed", "distance", "ts_ms", "gateway"]
WORD_COUNT_SCHEMA = "word string, count bigint"
LEADER_TABLE_SCHEMA = "product_name string, order_id bigint, price int, customer_name string, order_ts timestamp"


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Running count of every word after each of its occurrences, on a stream of text lines.

    Counts continue across micro-batches through a versioned table of word totals (see
    ``RunningCountTable``). Writes one text line per occurrence (word and running count) beside
    the rows.
    """
    base = run_dir(spark, "streaming-word-count")
    lines = stream.stream_table(spark, root, "text_lines")
    tokens = text.tokenize(lines, "line", ("line_id",))
    sink = RunningCountTable(base, "word", ["line_id", "pos"], "running_count", ["word", "running_count"])
    run_available(tokens, sink, f"{base}/checkpoint")
    return sink.read(spark, stateful.RUNNING_COUNT_SCHEMA)


def _word_count_merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Update-mode word totals replace the previous rows of the same words."""
    if previous is None:
        return batch
    return previous.join(batch.select("word"), "word", "left_anti").unionByName(batch)


def sql_stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word count written as SQL text over a streaming view of the text lines, in update mode."""
    base = run_dir(spark, "sql-stream-word-count")
    stream.stream_table(spark, root, "text_lines").createOrReplaceTempView("text_lines_stream")
    counted = spark.sql(f"""
        SELECT word, count(*) AS count
        FROM (SELECT explode(filter(split(lower(line), '{text.TOKEN_SEPARATOR}'), t -> t != '')) AS word
              FROM text_lines_stream)
        GROUP BY word""")
    sink = VersionedTable(f"{base}/table", _word_count_merge)
    run_available(counted, sink, f"{base}/checkpoint", output_mode="update")
    return sink.read(spark, WORD_COUNT_SCHEMA)


def restartable_word_count(spark: SparkSession, root: str, stop_after: int = 2, max_files: int | None = None,
                           folder: str | None = None) -> DataFrame:
    """Word count that is stopped after ``stop_after`` micro-batches and started again from its checkpoint.

    The stop may come while a micro-batch is running. The counts are checkpointed keyed state; the sink
    writes one table version per batch, so a batch replayed after the restart rewrites its own version
    instead of counting twice.
    """
    base = folder or run_dir(spark, "restartable-word-count")
    sink = VersionedTable(f"{base}/table", _word_count_merge)
    for stop in (stop_after, None):
        tokens = stream.stream_table(spark, root, "text_lines", max_files).select(F.explode(text.token_array("line")).alias("word"))
        counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        run_available(counts, sink, f"{base}/checkpoint", "update", stop_after_batches=stop)
    return sink.read(spark, WORD_COUNT_SCHEMA)


def product_price_leader(spark: SparkSession, root: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """For every order of the regular stream, its product's highest-priced order so far.

    Leaders carry across micro-batches and restarts through a versioned leader table
    (``RunningMaxByTable``), and within a batch the running max-by is bucketed, so the product holding an
    eighth of all orders is spread over many tasks. One text line per row.
    """
    base = folder or run_dir(spark, "product-price-leader")
    line_cols = ["order_id", "product_name", "leader_order_id", "leader_price", "leader_customer_name"]
    sink = RunningMaxByTable(base, "product_name", "price", "order_id", ["price", "customer_name"],
                             "leader_", line_cols)
    orders = stream.stream_table(spark, root, "regular_orders", max_files)
    run_available(orders.select("order_id", "product_name", "price", "customer_name"), sink, f"{base}/checkpoint")
    return sink.read(spark, stateful.LEADER_SCHEMA)


def two_tier_order_pricing(spark: SparkSession, root: str) -> DataFrame:
    """The regular and VIP streams merged and priced by tier; one text line per output row."""
    base = run_dir(spark, "two-tier-pricing")
    priced = order_jobs.two_tier(stream.stream_table(spark, root, "regular_orders"),
                                 stream.stream_table(spark, root, "vip_orders"))
    sink = BatchTable(f"{base}/out", ["order_id", "tier", "product_name", "price", "actual_price", "customer_name"])
    run_available(priced, sink, f"{base}/checkpoint")
    return sink.read(spark, order_jobs.TWO_TIER_SCHEMA)


def _top_speed(spark: SparkSession, root: str, horizon: int, base: str, max_files: int | None) -> DataFrame:
    sink = BatchTable(f"{base}/out", ["car_id", "fire_reading_id", "reading_id", "speed", "distance", "ts_ms"])
    readings = timeops.with_event_time(stream.stream_table(spark, root, "car_readings", max_files), "ts_ms")
    run_available(stateful.top_speed(readings, horizon), sink, f"{base}/checkpoint")
    return sink.read(spark, "car_id int, fire_reading_id bigint, reading_id bigint, speed int, distance double, "
                            "ts_ms bigint")


def car_top_speed(spark: SparkSession, root: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Top speed reported every 50 m with the coded 10 ms eviction horizon.

    Each car's buffer and anchor are kept across micro-batches and restored from the checkpoint. One
    text line per firing.
    """
    return _top_speed(spark, root, 10, folder or run_dir(spark, "car-top-speed"), max_files)


def car_top_speed_10s(spark: SparkSession, root: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Top speed reported every 50 m with a ten-second eviction horizon."""
    return _top_speed(spark, root, 10_000, folder or run_dir(spark, "car-top-speed-10s"), max_files)


def telemetry_stream_ingest(spark: SparkSession, root: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Readings appended from a file stream to a Parquet table, with event time.

    The file sink logs every committed batch in its metadata, so a batch redone after a restart
    is never written twice, and readers see each input row exactly once.
    """
    base = folder or run_dir(spark, "telemetry-ingest")
    readings = timeops.with_event_time(stream.stream_table(spark, root, "car_readings", max_files), "ts_ms")
    run_available(readings, None, f"{base}/checkpoint", fmt="parquet", path=f"{base}/table")
    return spark.read.parquet(f"{base}/table").select(*READING_COLS, "event_ts")


def dedup_readings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Redelivered readings dropped from the stream, keeping the first delivery of each reading_id.

    The de-duplication state is bounded by a watermark on the time of ingestion, not on event
    time, so a reading that is late in event time is never dropped for it.
    """
    base = run_dir(spark, "dedup-readings")
    readings = timeops.with_processing_time(stream.stream_table(spark, root, "car_readings"), "ingest_ts")
    unique = (readings.withWatermark("ingest_ts", "10 minutes")
              .dropDuplicatesWithinWatermark(["reading_id"]).select(*READING_COLS))
    run_available(unique, None, f"{base}/checkpoint", fmt="parquet", path=f"{base}/table")
    return spark.read.parquet(f"{base}/table").select(*READING_COLS)


def _leader_merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The batch's leaders merged with the table's: the same max-by rule over both."""
    best = keyed.keyed_max_by(batch.where(F.col("product_name").isNotNull()), "product_name", "price", "order_id",
                              ["price", "customer_name", "order_ts"])
    if previous is None:
        return best
    both = previous.unionByName(best)
    return keyed.keyed_max_by(both, "product_name", "price", "order_id", ["price", "customer_name", "order_ts"])


def latest_leader_upsert(spark: SparkSession, root: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """A table of each product's highest-priced order, upserted from the order stream per batch."""
    base = folder or run_dir(spark, "leader-upsert")
    sink = VersionedTable(f"{base}/table", _leader_merge)
    run_available(stream.stream_table(spark, root, "regular_orders", max_files), sink, f"{base}/checkpoint")
    return sink.read(spark, LEADER_TABLE_SCHEMA)


def checkpointed_sink_delivery(spark: SparkSession, root: str, threads: int = concurrent.DEFAULT_THREADS,
                               capacity: int = concurrent.DEFAULT_CAPACITY, max_files: int | None = None,
                               folder: str | None = None) -> DataFrame:
    """Streaming concurrent delivery; a batch commits only after its records are delivered.

    Returns the distinct values the receiver got. After a failure some may have arrived twice, none is lost.
    """
    base = folder or run_dir(spark, "checkpointed-delivery")
    sink = concurrent.write_stream_concurrent("value", concurrent.folder_receiver(f"{base}/received", 0.2),
                                              threads, capacity)
    run_available(stream.stream_table(spark, root, "sink_outbox", max_files), sink, f"{base}/checkpoint")
    return concurrent.read_received(spark, f"{base}/received").distinct()


def reading_position_join(spark: SparkSession, root: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Readings joined to the same car's position fixes within one second, both read as streams.

    Both sides have event-time watermarks of ten minutes, so rows that can no longer find a partner
    are not kept for later micro-batches; the join key also holds a time bucket against hot cars.
    """
    from eventide.operators import joins

    base = folder or run_dir(spark, "reading-position-join")
    r = (stream.stream_table(spark, root, "car_readings", max_files).where(F.col("ts_ms").isNotNull())
         .select("reading_id", "car_id", F.col("ts_ms").alias("reading_ts_ms"), "speed")
         .withColumn("r_time", F.timestamp_millis("reading_ts_ms")))
    p = (stream.stream_table(spark, root, "car_positions", max_files).where(F.col("ts_ms").isNotNull())
         .select("point_id", F.col("car_id").alias("p_car_id"), F.col("ts_ms").alias("point_ts_ms"), "lon", "lat")
         .withColumn("p_time", F.timestamp_millis("point_ts_ms")))

    def close(readings: DataFrame, fixes: DataFrame) -> DataFrame:
        return joins.interval_join(readings, fixes, "car_id", "p_car_id", "r_time", "p_time", "-1 second", "1 second",
                                   "10 minutes", "10 minutes", bucket_seconds=1).drop("p_car_id", "r_time", "p_time")

    sink = JoinedPairs(f"{base}/out", close, ["reading_ts_ms", "point_ts_ms"], reach=1_000, delay=600_000)
    run_available(both_sides(r, p), sink, f"{base}/checkpoint")
    return sink.read(spark, "reading_id bigint, point_id bigint, car_id int, reading_ts_ms bigint, "
                            "point_ts_ms bigint, speed int, lon float, lat float")


def idle_car_alerts(spark: SparkSession, root: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Alerts from event-time timers when a car has sent no reading for one minute."""
    base = folder or run_dir(spark, "idle-car-alerts")
    sink = BatchTable(f"{base}/out")
    alerts = stateful.idle_alerts(stream.stream_table(spark, root, "car_readings", max_files), 60_000, "10 minutes")
    run_available(alerts, sink, f"{base}/checkpoint")
    return sink.read(spark, stateful.IDLE_ALERT_SCHEMA)


def watermarked_order_counts(spark: SparkSession, root: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Orders per ten-minute event-time window; rows behind a one-minute watermark are dropped.

    In append mode a window is emitted once the watermark passes its end, so the windows still
    open when the input ends stay in state until later orders arrive.
    """
    base = folder or run_dir(spark, "watermarked-order-counts")
    orders = stream.stream_table(spark, root, "regular_orders", max_files)
    counts = timeops.window_agg(orders.withWatermark("order_ts", "1 minute"), [], "order_ts", "10 minutes", [F.count(F.lit(1)).alias("orders")])
    sink = BatchTable(f"{base}/out")
    run_available(counts, sink, f"{base}/checkpoint")
    return sink.read(spark, "window_start timestamp, window_end timestamp, orders bigint")


def readings_with_ingest_time(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the wall-clock time of its micro-batch appended as the last column."""
    base = run_dir(spark, "ingest-time")
    readings = stream.stream_table(spark, root, "car_readings").select("reading_id", "car_id", "ts_ms")
    stamped = timeops.with_processing_time(readings, "ingest_ts")
    run_available(stamped, None, f"{base}/checkpoint", fmt="parquet", path=f"{base}/table")
    return spark.read.parquet(f"{base}/table").select("reading_id", "car_id", "ts_ms", "ingest_ts")


def merged_order_stream(spark: SparkSession, root: str) -> DataFrame:
    """Both order streams merged into one, every row kept, written by a file sink."""
    base = run_dir(spark, "merged-orders")
    merged = rows.merge_streams(stream.stream_table(spark, root, "regular_orders"),
                                stream.stream_table(spark, root, "vip_orders"))
    run_available(merged, None, f"{base}/checkpoint", fmt="parquet", path=f"{base}/table")
    return spark.read.parquet(f"{base}/table").select(*order_jobs.ORDER_COLUMNS)
