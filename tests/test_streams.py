"""Stream jobs, sinks and sequential operators: against DuckDB, brute force or exact round trips."""

import json
import os
import sys
import threading
import time

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from eventide.operators import text, triggers
from eventide.plans import car_jobs, order_jobs, stream_jobs, text_jobs
from eventide.sources import concurrent
from tests.conftest import assert_same, duck, in_parts, rows_of, run_with_restart

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def brute_top_speed(pdf: pd.DataFrame, horizon: int, threshold: float = 50.0) -> list[tuple]:
    """The top-speed window evaluated literally: a plain buffer list per car."""
    out = []
    kept = pdf[pdf.distance.notna() & pdf.ts_ms.notna()].sort_values(["car_id", "reading_id"], kind="stable")
    for car, group in kept.groupby("car_id", sort=False):
        buffer, anchor = [], None
        for r in group.itertuples(index=False):
            buffer.append(r)
            if anchor is None:
                anchor = r.distance
                continue
            if not r.distance - anchor > threshold:
                continue
            anchor = r.distance
            newest = max(b.ts_ms for b in buffer)
            buffer = [b for b in buffer if b.ts_ms > newest - horizon]
            cands = [b for b in buffer if not pd.isna(b.speed)]
            if cands:
                w = min(cands, key=lambda b: (-b.speed, b.reading_id))
                out.append((int(car), int(r.reading_id), int(w.reading_id), int(w.speed), float(w.distance), int(w.ts_ms)))
            else:
                out.append((int(car), int(r.reading_id), None, None, None, None))
    return sorted(out, key=lambda t: t[1])


@pytest.mark.parametrize("horizon", [10, 10_000])
def test_top_speed_batch_matches_brute_force(spark, odd, horizon):
    pdf = pd.read_parquet(f"{odd}/car_readings.parquet")
    got = triggers.top_speed(spark.read.parquet(f"{odd}/car_readings.parquet"), horizon).toPandas()
    got = sorted((tuple(None if pd.isna(v) else v for v in r) for r in
                  got[["car_id", "fire_reading_id", "reading_id", "speed", "distance", "ts_ms"]].itertuples(index=False)),
                 key=lambda t: t[1])
    want = brute_top_speed(pdf, horizon)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert tuple(int(x) if isinstance(x, float) and i != 4 else x for i, x in enumerate(a)) == b


def test_top_speed_stream_with_restart_equals_batch(spark, odd, tmp_path):
    stream_out = run_with_restart(spark, odd, tmp_path, stream_jobs.car_top_speed_10s, ["car_readings"]).toPandas()
    batch_out = triggers.top_speed(spark.read.parquet(f"{odd}/car_readings.parquet"), 10_000).toPandas()
    cols = list(batch_out.columns)
    assert rows_of(stream_out, cols) == rows_of(batch_out, cols)


def test_streaming_word_count_matches_sql(spark, odd):
    assert_same(stream_jobs.streaming_word_count(spark, odd), odd, text_jobs.STREAMING_WORD_COUNT_SQL)


def test_stream_word_counts_match_sql(spark, odd):
    assert_same(stream_jobs.sql_stream_word_count(spark, odd), odd, text_jobs.WORD_COUNT_SQL)


def test_two_tier_stream_matches_sql(spark, odd):
    assert_same(stream_jobs.two_tier_order_pricing(spark, odd), odd, order_jobs.TWO_TIER_ORDER_PRICING_SQL)


def test_dedup_keeps_one_row_per_reading(spark, odd):
    assert_same(stream_jobs.dedup_readings_stream(spark, odd), odd, car_jobs.DEDUP_READINGS_STREAM_SQL)


def test_stream_join_matches_sql(spark, odd):
    assert_same(stream_jobs.reading_position_join(spark, odd), odd, car_jobs.READING_POSITION_JOIN_SQL)


class CountingReceiver:
    """A slow receiver that records the most calls it saw running at once."""

    def __init__(self, folder):
        self.folder, self.lock, self.now, self.peak = folder, threading.Lock(), 0, 0

    def __call__(self, value):
        with self.lock:
            self.now += 1
            self.peak = max(self.peak, self.now)
        time.sleep(0.002)
        with self.lock:
            self.now -= 1

    def close(self):
        with open(os.path.join(self.folder, f"peak-{id(self)}-{os.getpid()}.json"), "w") as fh:
            json.dump({"peak": self.peak}, fh)


def test_delivery_bounds_concurrency(spark, tmp_path):
    folder = str(tmp_path)
    df = spark.createDataFrame([(f"v{i}",) for i in range(2000)] + [(None,)] * 10, "value string").repartition(4)
    concurrent.write_concurrent(df, "value", lambda: CountingReceiver(folder), threads=3, capacity=20)
    peaks = [json.load(open(os.path.join(folder, n)))["peak"] for n in os.listdir(folder)]
    assert peaks and max(peaks) <= 3


def test_delivery_queue_and_nulls():
    seen, lock = [], threading.Lock()

    def slow(value):
        with lock:
            seen.append(value)
        time.sleep(0.001)

    values = [f"v{i}" for i in range(500)] + [None] * 5
    assert concurrent.deliver_all(iter(values), slow, threads=4, capacity=10) == 500
    assert sorted(seen) == sorted(v for v in values if v is not None)


def test_receiver_error_fails_instead_of_hanging():
    def broken(value):
        if value == "v7":
            raise ValueError("receiver down")

    with pytest.raises(ValueError):
        concurrent.deliver_all((f"v{i}" for i in range(1000)), broken, threads=2, capacity=5)


def test_speed_quantiles_rank_error(spark, odd):
    got = car_jobs.approx_speed_quantiles(spark, odd).toPandas().set_index("car_id")
    pdf = pd.read_parquet(f"{odd}/car_readings.parquet")
    for car, speeds in pdf[pdf.speed.notna()].groupby("car_id")["speed"]:
        values = sorted(speeds.astype(int))
        n = len(values)
        for col, q in (("p50", 0.5), ("p95", 0.95)):
            v = int(got.loc[car, col])
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (car, col, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_idle_alerts_are_real_gaps(spark, odd):
    """Alerts reflect the stream as it arrived: both ends are readings of the car, a minute apart."""
    alerts = stream_jobs.idle_car_alerts(spark, odd).toPandas()
    seen = duck(odd, "SELECT DISTINCT car_id, ts_ms FROM car_readings WHERE ts_ms IS NOT NULL")
    known = set(zip(seen.car_id, seen.ts_ms))
    gap_alerts = alerts[alerts.source == "gap"]
    assert len(gap_alerts)
    assert all((c, s) in known and (c, e) in known and e - s > 60_000
               for c, s, e in zip(gap_alerts.car_id, gap_alerts.last_seen_ms, gap_alerts.resumed_ms))
    assert (alerts.alert_ms - alerts.last_seen_ms == 60_000).all()
    # All readings came in one micro-batch, so the gaps are those of the whole table.
    gaps = duck(odd, f"SELECT car_id, gap_start_ms, gap_end_ms FROM ({car_jobs.CAR_IDLE_GAPS_SQL})")
    assert rows_of(gap_alerts.set_axis(["car_id", "gap_start_ms", "alert_ms", "gap_end_ms", "source"], axis=1), gaps.columns) == rows_of(gaps, gaps.columns)


def test_watermarked_counts(spark, odd, tmp_path):
    """In one micro-batch no order is late, so every window that has ended holds all its orders."""
    sql = """SELECT time_bucket(INTERVAL 10 MINUTE, order_ts) AS window_start, window_start + INTERVAL 10 MINUTE AS window_end,
                    count(*) AS orders FROM regular_orders GROUP BY 1"""
    ended = "window_end <= (SELECT max(order_ts) - INTERVAL 1 MINUTE FROM regular_orders)"
    assert_same(stream_jobs.watermarked_order_counts(spark, odd), odd, f"SELECT * FROM ({sql}) WHERE {ended}")
    got = run_with_restart(spark, odd, tmp_path, stream_jobs.watermarked_order_counts, ["regular_orders"]).toPandas()
    want = duck(odd, sql)
    true = {pd.Timestamp(w).tz_localize(None): n for w, n in zip(want.window_start, want.orders)}
    assert len(got) and not got.window_start.duplicated().any()
    assert all(n <= true[pd.Timestamp(w)] for w, n in zip(got.window_start, got.orders))


def test_ingest_time_is_the_last_column(spark, odd):
    start = pd.Timestamp.now(tz="UTC").tz_localize(None) - pd.Timedelta(seconds=1)
    out = stream_jobs.readings_with_ingest_time(spark, odd)
    assert out.columns[-1] == "ingest_ts"
    pdf = out.toPandas()
    assert len(pdf) == len(pd.read_parquet(f"{odd}/car_readings.parquet"))
    assert (pdf.ingest_ts >= start).all()


def test_heavy_words_meet_the_thresholds(spark, odd):
    got = {r.word: r["count"] for r in text_jobs.heavy_words(spark, odd).collect()}
    counts = duck(odd, text_jobs.WORD_COUNT_SQL)
    total = counts["count"].sum()
    for w, c in zip(counts.word, counts["count"]):
        if c >= 0.001 * total:
            assert got[w] == c
        if c < 0.0005 * total:
            assert w not in got


def test_tokens_of_a_stream_equal_tokens_of_the_table(spark, odd):
    lines = spark.read.parquet(f"{odd}/text_lines.parquet")
    assert text.tokenize(lines).count() == duck(odd, f"SELECT count(*) AS n FROM ({text_jobs.LINE_TOKENS_SQL})").n[0]


def test_time_ordered_positions_with_small_partitions(spark, odd):
    from eventide.operators import timeops

    r = spark.read.parquet(f"{odd}/car_readings.parquet").select("reading_id", "car_id", "speed", "ts_ms")
    out = timeops.sort_positions(r, [F.col("ts_ms").asc_nulls_last(), F.col("reading_id").asc()], partitions=13)
    assert_same(out.select("position", "reading_id", "car_id", "speed", "ts_ms"), odd, car_jobs.READINGS_TIME_ORDERED_SQL)


def test_late_rows_with_small_buckets(spark, odd):
    r = spark.read.parquet(f"{odd}/car_readings.parquet")
    out = car_jobs.late_table(r, bucket_width=997).select("reading_id", "car_id", "gateway", "ts_ms", "max_prev_ts",
                                                          "lateness_ms")
    assert_same(out, odd, car_jobs.LATE_READINGS_SQL)


def test_trailing_top_with_small_buckets(spark, odd):
    r = spark.read.parquet(f"{odd}/car_readings.parquet")
    assert_same(car_jobs.trailing_top(r, bucket_width=10_000), odd, car_jobs.TRAILING_TOP_SPEED_SQL)


class FlakyReceiver(concurrent.FolderReceiver):
    """Fails once, on one value, the first time it sees it (a marker file remembers the failure)."""

    def __init__(self, folder, marker, bad):
        super().__init__(folder)
        self.marker, self.bad = marker, bad

    def __call__(self, value):
        if value == self.bad and not os.path.exists(self.marker):
            open(self.marker, "w").close()
            raise RuntimeError("receiver unavailable")
        super().__call__(value)


def test_failed_batch_is_delivered_after_restart(spark, tmp_path):
    from eventide.sources import stream
    from eventide.sources.tables import SCHEMAS
    from eventide.streaming.runner import run_available

    values = [f"value-{i}" for i in range(300)]
    rows = [(i, None, v) for i, v in enumerate(values)] + [(1000 + i, None, None) for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMAS["sink_outbox"])
    in_parts(df, tmp_path / "in", "record_id", 3)
    received, marker = str(tmp_path / "received"), str(tmp_path / "failed-once")
    sink = concurrent.write_stream_concurrent("value", lambda: FlakyReceiver(received, marker, "value-150"))

    def outbox():
        return stream.read_stream(spark, str(tmp_path / "in"), SCHEMAS["sink_outbox"], max_files=1)

    with pytest.raises(Exception):
        run_available(outbox(), sink, str(tmp_path / "checkpoint"))
    assert os.path.exists(marker)
    run_available(outbox(), sink, str(tmp_path / "checkpoint"))
    got = {r.value for r in concurrent.read_received(spark, received).collect()}
    assert got == set(values)


def test_running_counts_continue_across_batches(spark, odd, tmp_path):
    from eventide.sources import stream
    from eventide.streaming import stateful
    from eventide.streaming.runner import RunningCountTable, run_available

    sink = RunningCountTable(str(tmp_path / "out"), "word", ["line_id", "pos"], bucket_width=50)

    def count(spark, root, max_files, folder):
        lines = stream.stream_table(spark, root, "text_lines", max_files)
        run_available(text.tokenize(lines, "line", ("line_id",)), sink, f"{folder}/checkpoint")
        return sink.read(spark, stateful.RUNNING_COUNT_SCHEMA)

    assert_same(run_with_restart(spark, odd, tmp_path, count, ["text_lines"]), odd, text_jobs.STREAMING_WORD_COUNT_SQL)


def test_keyed_state_running_counts_match_sql(spark, odd, tmp_path):
    from eventide.sources import stream
    from eventide.streaming import stateful
    from eventide.streaming.runner import BatchTable, run_available

    tokens = text.tokenize(stream.stream_table(spark, odd, "text_lines"), "line", ("line_id",))
    sink = BatchTable(str(tmp_path / "out"))
    run_available(stateful.running_word_counts(tokens), sink, str(tmp_path / "checkpoint"))
    assert_same(sink.read(spark, stateful.RUNNING_COUNT_SCHEMA), odd, text_jobs.STREAMING_WORD_COUNT_SQL)


def test_gateway_lag_profile_against_brute_force(spark, odd):
    got = car_jobs.gateway_lag_profile(spark, odd).toPandas().set_index("gateway")
    late = duck(odd, car_jobs.LATE_READINGS_SQL)
    every = duck(odd, "SELECT gateway, count(*) AS n FROM car_readings GROUP BY gateway").set_index("gateway")
    assert set(got.index) == set(every.index)
    for gw, n in every.n.items():
        lags = sorted(late[late.gateway == gw].lateness_ms.astype(int))
        assert got.loc[gw, "readings"] == n and got.loc[gw, "late_readings"] == len(lags)
        assert abs(got.loc[gw, "late_share"] - len(lags) / n) < 1e-12
        for col, q in (("p50_lateness_ms", 0.5), ("p95_lateness_ms", 0.95)):
            if not lags:
                assert pd.isna(got.loc[gw, col])
                continue
            v = int(got.loc[gw, col])
            target = -(-q * len(lags) // 1)
            ranks = [i + 1 for i, x in enumerate(lags) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(lags)


def test_top_speed_stream_coded_horizon_matches_brute_force(spark, odd):
    got = stream_jobs.car_top_speed(spark, odd).toPandas()
    want = brute_top_speed(pd.read_parquet(f"{odd}/car_readings.parquet"), 10)
    cols = ["car_id", "fire_reading_id", "reading_id", "speed", "distance", "ts_ms"]
    assert rows_of(got, cols) == rows_of(pd.DataFrame(want, columns=cols), cols)


def test_keyed_state_price_leaders_match_sql(spark, odd, tmp_path):
    from eventide.sources import stream
    from eventide.streaming import stateful
    from eventide.streaming.runner import BatchTable, run_available

    sink = BatchTable(str(tmp_path / "out"))
    run_available(stateful.price_leaders(stream.stream_table(spark, odd, "regular_orders")), sink,
                  str(tmp_path / "checkpoint"))
    assert_same(sink.read(spark, stateful.LEADER_SCHEMA), odd, order_jobs.PRODUCT_PRICE_LEADER_SQL)


def test_price_leader_table_with_small_buckets_and_three_batches(spark, odd, tmp_path):
    from eventide.sources import stream
    from eventide.sources.tables import SCHEMAS
    from eventide.streaming import stateful
    from eventide.streaming.runner import RunningMaxByTable, run_available

    orders = spark.read.parquet(f"{odd}/regular_orders.parquet")
    in_parts(orders, tmp_path / "in", "order_id", 3)
    sink = RunningMaxByTable(str(tmp_path / "out"), "product_name", "price", "order_id", ["price", "customer_name"],
                             bucket_width=5000)
    src = stream.read_stream(spark, str(tmp_path / "in"), SCHEMAS["regular_orders"], max_files=1)
    run_available(src.select("order_id", "product_name", "price", "customer_name"), sink, str(tmp_path / "ck"))
    assert_same(sink.read(spark, stateful.LEADER_SCHEMA), odd, order_jobs.PRODUCT_PRICE_LEADER_SQL)


def test_running_max_by_with_two_level_offsets(spark, odd):
    from eventide.operators import keyed

    orders = spark.read.parquet(f"{odd}/regular_orders.parquet").where(F.col("product_name").isNotNull())
    rank = keyed._rank_struct("price", "order_id", ["price", "customer_name"], True)
    out = keyed.running_agg(orders, "product_name", ["order_id"], rank, "max", "_best", bucket_width=5_000, fanout=2)
    got = out.select("order_id", "product_name", F.col("_best.order_id").alias("leader_order_id"),
                     F.col("_best.price").alias("leader_price"),
                     F.col("_best.customer_name").alias("leader_customer_name"))
    assert_same(got, odd, order_jobs.PRODUCT_PRICE_LEADER_SQL)


def test_streams_read_tables_stored_as_folders(spark, small, tmp_path):
    from eventide.sources import stream

    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    lines.repartition(4).write.parquet(str(tmp_path / "text_lines.parquet"))
    for root in (small, str(tmp_path)):
        out = tmp_path / f"out-{len(root)}"
        query = (stream.stream_table(spark, root, "text_lines").writeStream.format("parquet").trigger(availableNow=True)
                 .option("checkpointLocation", f"{out}-checkpoint").start(str(out)))
        query.awaitTermination()
        assert spark.read.parquet(str(out)).count() == lines.count() > 0


def test_unfinished_versions_are_not_read(spark, tmp_path):
    from eventide.streaming.runner import VersionedTable

    table = VersionedTable(str(tmp_path / "t"), lambda previous, batch: batch)
    table(spark.range(3), 0)
    (tmp_path / "t" / "version=1" / "_temporary").mkdir(parents=True)
    assert table.read(spark, "id long").count() == 3
