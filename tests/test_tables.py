"""Tables, views, multi-inserts, partitioned tables, session windows and interval joins."""

import datetime

from pyspark.sql import functions as F

from eventide.operators import joins, timeops
from eventide.plans import text_jobs
from eventide.sources import tables
from tests.conftest import assert_same


def test_insert_many_writes_each_target(spark, tmp_path):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "id long, k string")
    src.createOrReplaceTempView("many_src")
    tables.declare_table(spark, "many_all", "id long, k string", "parquet", str(tmp_path / "all"))
    tables.declare_table(spark, "many_a", "id long", "parquet", str(tmp_path / "a"))
    tables.insert_many(spark, "many_src", [("many_all", "SELECT id, k"), ("many_a", "SELECT id WHERE k = 'a'")])
    assert spark.table("many_all").count() == 3
    assert sorted(r.id for r in spark.table("many_a").collect()) == [1, 3]


def test_session_windows(spark):
    rows = [(1, "2026-03-01 00:00:00"), (1, "2026-03-01 00:04:00"), (1, "2026-03-01 00:20:00"), (2, "2026-03-01 00:01:00")]
    df = spark.createDataFrame(rows, "car_id int, t string").withColumn("ts", F.to_timestamp("t"))
    out = timeops.session_agg(df, ["car_id"], "ts", "5 minutes", [F.count(F.lit(1)).alias("n")])
    got = sorted((r.car_id, r.n) for r in out.collect())
    assert got == [(1, 1), (1, 2), (2, 1)]


def test_interval_join_without_buckets(spark, odd):
    from eventide.plans import car_jobs

    r = (spark.read.parquet(f"{odd}/car_readings.parquet").where(F.col("ts_ms").isNotNull())
         .select("reading_id", "car_id", F.col("ts_ms").alias("reading_ts_ms"), "speed")
         .withColumn("r_time", F.timestamp_millis("reading_ts_ms")))
    p = (spark.read.parquet(f"{odd}/car_positions.parquet")
         .select("point_id", F.col("car_id").alias("p_car_id"), F.col("ts_ms").alias("point_ts_ms"), "lon", "lat")
         .withColumn("p_time", F.timestamp_millis("point_ts_ms")))
    out = joins.interval_join(r, p, "car_id", "p_car_id", "r_time", "p_time", "-1 second", "1 second",
                              "10 minutes", "10 minutes")
    assert_same(out.select("reading_id", "point_id", "car_id", "reading_ts_ms", "point_ts_ms", "speed", "lon", "lat"),
                odd, car_jobs.READING_POSITION_JOIN_SQL)


def test_word_count_is_registered_under_a_name(spark, odd):
    lines = tables.register_table(spark.read.parquet(f"{odd}/text_lines.parquet"), "lines_by_name")
    counted = tables.run_sql(spark, "SELECT word, count(*) AS count FROM (SELECT explode(filter(split(lower(line), "
                             "'[^A-Za-z0-9_]+'), t -> t != '')) AS word FROM lines_by_name) GROUP BY word")
    assert lines.count() > 0
    assert_same(counted, odd, text_jobs.WORD_COUNT_SQL)


def test_connector_write_and_read_round_trip(spark, odd, tmp_path):
    orders = spark.read.parquet(f"{odd}/vip_orders.parquet")
    tables.write_table(orders, "parquet", str(tmp_path / "pq"), partition_by=["product_name"])
    back = tables.read_table(spark, "parquet", str(tmp_path / "pq")).select(*orders.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, orders.collect()), key=str)
    tables.write_table(orders.select("order_id", "customer_name"), "csv", str(tmp_path / "csv"), header="true")
    csv = tables.read_table(spark, "csv", str(tmp_path / "csv"), "order_id bigint, customer_name string", header="true")
    assert csv.count() == orders.count()


def test_csv_column_round_trip_keeps_values_exactly(spark, tmp_path):
    # Made-up words for the test, with spaces, quotes, commas and an empty value.
    words = [" lead", "trail ", "in  ner", 'quo"te', "com,ma", "", None, "Straße", "小明"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    tables.write_csv_column(df, "word", str(tmp_path / "w.csv"))
    back = [r.word for r in tables.read_csv(spark, str(tmp_path / "w.csv"), "word string").collect()]
    want = [None if w == "" else w for w in words]
    assert sorted(back, key=lambda v: (v is None, v or "")) == sorted(want, key=lambda v: (v is None, v or ""))


def test_bounded_source_keeps_order(spark):
    df = tables.from_rows(spark, [("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    assert [(r.k, r.seq) for r in df.orderBy("seq").collect()] == [("a", 0), ("b", 1), ("c", 2)]


def test_python_flat_map(spark):
    from eventide.operators import rows
    from eventide.session import ship_package

    ship_package(spark)
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "id long, text string")

    def split_words(rec):
        for i, w in enumerate(rec["text"].split()):
            yield {"id": rec["id"], "i": i, "w": w}

    out = rows.flat_map_python(df, split_words, "id long, i long, w string")
    assert sorted(map(tuple, out.collect())) == [(1, 0, "a"), (1, 1, "b"), (3, 0, "c")]
