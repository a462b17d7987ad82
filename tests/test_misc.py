"""Smaller operators: sketch distinct counts, the keyed processor, CSV inserts and filters."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators import approx, rows
from eventide.sources import stream, tables
from eventide.streaming import stateful
from eventide.streaming.runner import BatchTable, run_available
from tests.conftest import duck, in_parts


def test_sketch_distinct_counts_are_close(spark, odd):
    both = (spark.read.parquet(f"{odd}/regular_orders.parquet").select("product_name", "customer_name")
            .unionByName(spark.read.parquet(f"{odd}/vip_orders.parquet").select("product_name", "customer_name")))
    got = approx.distinct_count(both, "product_name", "customer_name", "n", exact=False, rsd=0.01).toPandas()
    want = duck(odd, "SELECT product_name, count(DISTINCT customer_name) AS n FROM "
                     "(SELECT product_name, customer_name FROM regular_orders UNION ALL "
                     "SELECT product_name, customer_name FROM vip_orders) WHERE product_name IS NOT NULL GROUP BY 1")
    merged = got.merge(want, on="product_name", suffixes=("_got", "_want"))
    assert len(merged) == len(want)
    err = (merged.n_got - merged.n_want).abs() / merged.n_want.clip(lower=1)
    assert (err <= 0.05).mean() >= 0.95


def _count_rows(key, chunks, state):
    n = sum(len(c) for c in chunks)
    total = (state.get[0] if state.exists else 0) + n
    state.update((total,))
    yield pd.DataFrame({"car_id": [key[0]], "seen": [total]})


def test_process_keyed_keeps_state_across_batches(spark, odd, tmp_path):
    readings = spark.read.parquet(f"{odd}/car_readings.parquet")
    in_parts(readings, tmp_path / "in", "reading_id", 3)
    src = stream.read_stream(spark, str(tmp_path / "in"), tables.SCHEMAS["car_readings"], max_files=1)
    out = stateful.process_keyed(src.select("car_id", "reading_id"), "car_id", _count_rows,
                                 "car_id int, seen long", "seen long")
    sink = BatchTable(str(tmp_path / "out"))
    run_available(out, sink, str(tmp_path / "ck"))
    got = sink.read(spark, "car_id int, seen long").groupBy("car_id").agg(F.max("seen").alias("seen"))
    want = readings.groupBy("car_id").agg(F.count(F.lit(1)).alias("seen"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_insert_csv_declares_and_appends(spark, tmp_path):
    df = spark.createDataFrame([("a", 2), (None, 0), ("b c", 1)], "word string, count bigint")
    back = tables.insert_csv(df, "csv_counts_test", str(tmp_path / "t"), "word string, count bigint")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_filter_rows_treats_null_as_false(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 50)], "id long, v int")
    assert [r.id for r in rows.filter_rows(df, F.col("v") > 10).collect()] == [3]


def test_command_line_runner(spark, small, tmp_path, capsys):
    from eventide import run

    run.main(["--list"])
    names = capsys.readouterr().out.split()
    assert "word_count" in names and "car_top_speed" in names and "regular" not in names
    run.main(["word_count", small, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


class Log:
    """Notes in a folder when it is opened and closed."""

    def __init__(self, folder, partition):
        self.name = f"{folder}/{partition}"
        open(f"{self.name}-open", "x").close()

    def close(self):
        open(f"{self.name}-close", "x").close()


@pytest.mark.parametrize("fails", [False, True])
def test_every_task_opens_and_closes_one_resource(spark, tmp_path, fails):
    def double(log, pdf):
        assert os.path.exists(f"{log.name}-open") and not os.path.exists(f"{log.name}-close")
        return pdf * 2 if not fails else pdf / "text"

    folder = str(tmp_path)
    out = rows.map_with_resource(spark.range(0, 30_000, 1, 3), lambda partition: Log(folder, partition), double, Log.close, "id long")
    if fails:
        with pytest.raises(Exception):
            out.collect()
        names = {n.split("-")[0] for n in os.listdir(folder)}
        assert names and {n for n in names if os.path.exists(f"{folder}/{n}-close")} == names
    else:
        assert sorted(r.id for r in out.collect()) == list(range(0, 60_000, 2))
        assert sorted(os.listdir(folder)) == [f"{i}-{what}" for i in range(3) for what in ("close", "open")]


def test_a_large_table_loses_its_copies_in_small_tasks(spark):
    from eventide.operators import rows

    twice = spark.range(1000).union(spark.range(1000))
    once = rows.without_copies(twice, "id", rows_per_task=100)
    assert once.rdd.getNumPartitions() == 20 and once.count() == 1000


def test_sessions_first_reduce_the_rows_of_a_gap(spark):
    """Times exactly a gap apart belong together, in whatever slot they fall."""
    from eventide.operators import timeops

    times = [-5, 0, 9, 10, 20, 31, 39, 49, 60, 3_600_001]
    found = timeops.sessions(spark.createDataFrame([(1, t) for t in times], "k int, t long"), "k", "t", 10, bucket_width=30)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(-5, 20, 5), (31, 49, 3), (60, 60, 1), (3_600_001, 3_600_001, 1)]
