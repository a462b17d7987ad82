"""Golden cases: small hand-checked inputs for the keyed, pricing, telemetry and geo operators."""

import math

import pytest
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions.sql import register_geo_functions
from eventide.operators import keyed, rows, triggers
from eventide.plans import order_jobs
from eventide.sources import tables

# Made-up orders for the test: "lamp" has a tie for its highest price, "rope" and "tent" a lower later one.
ORDERS = [("rope", 9, "Ida"), ("lamp", 31, "Noor"), ("rope", 4, "Noor"), ("lamp", 12, "Ida"), ("tent", 80, "Ida"),
          ("lamp", 31, "Ida"), ("tent", 79, "Ødegård")]
ORDER_SCHEMA = "product_name string, price int, customer_name string"


def test_keyed_max_by_keeps_the_first_on_a_tie(spark):
    df = tables.from_rows(spark, ORDERS, ORDER_SCHEMA)
    got = {r.product_name: r.seq for r in keyed.keyed_max_by(df, "product_name", "price", "seq", ["price"]).collect()}
    assert got == {"rope": 0, "lamp": 1, "tent": 4}


@pytest.mark.parametrize("first,winners", [(True, [0, 1, 0, 1, 4, 1, 4]), (False, [0, 1, 0, 1, 4, 5, 4])])
def test_running_max_by_trace(spark, first, winners):
    df = tables.from_rows(spark, ORDERS, ORDER_SCHEMA)
    out = keyed.running_max_by(df, "product_name", "price", "seq", ["price"], "best_", first, bucket_width=2)
    assert [r.best_seq for r in out.orderBy("seq").collect()] == winners


def test_two_tier_prices_keep_the_association(spark):
    # Made-up orders: for a price of 6, 6 * 0.8 * 0.7 and 6 * (0.8 * 0.7) differ in their last digit.
    reg = spark.createDataFrame([(1, "lamp", 6, "Noor", None), (2, "rope", 9, "Ida", None)],
                                "order_id long, product_name string, price int, customer_name string, order_ts timestamp")
    vip = spark.createDataFrame([(3, "lamp", 6, "Ida", None), (4, "tent", 79, "Noor", None)], reg.schema)
    got = {r.order_id: r.actual_price for r in order_jobs.two_tier(reg, vip).collect()}
    assert got == {1: 6 * 0.8, 2: 9 * 0.8, 3: 6 * 0.8 * 0.7, 4: 79 * 0.8 * 0.7}


def test_word_csv_blank_and_quoted_empty(spark, tmp_path):
    src = tmp_path / "words.csv"
    src.write_text('a\n\nA\n""\na\n', encoding="utf-8")
    got = {r.word: r["count"] for r in keyed.group_count(tables.read_csv(spark, str(src), "word string"), "word").collect()}
    assert got == {"a": 2, "A": 1, None: 0}


TRACE = [55, 60, 65, 60, 55, 50, 55, 60, 55]


def _telemetry(spark):
    data, total = [], 0
    for seq, speed in enumerate(TRACE):
        total += speed
        data.append((1, seq, speed, total / 3.6, 100 * seq))
    return spark.createDataFrame(data, "car_id int, reading_id long, speed int, distance double, ts_ms long")


def test_odometer_trace(spark):
    df = _telemetry(spark).drop("distance")
    got = [round(r.odometer_m, 2) for r in keyed.odometer(df, "car_id", "speed", "reading_id").orderBy("reading_id").collect()]
    assert got == [15.28, 31.94, 50.0, 66.67, 81.94, 95.83, 111.11, 127.78, 143.06]


@pytest.mark.parametrize("horizon,winners", [(10, [3, 7]), (500, [2, 3]), (10_000, [2, 2])])
def test_top_speed_horizons(spark, horizon, winners):
    out = triggers.top_speed(_telemetry(spark), horizon).orderBy("fire_reading_id").collect()
    assert [r.fire_reading_id for r in out] == [3, 7]
    assert [r.reading_id for r in out] == winners


def test_trigger_is_strict(spark):
    df = spark.createDataFrame([(1, i, float(d)) for i, d in enumerate([0, 50, 51, 101, 102])],
                               "car_id int, reading_id long, distance double")
    got = [r.distance for r in triggers.distance_firings(df).orderBy("reading_id").collect()]
    assert got == [51.0, 102.0]


POINTS = [(-73.9855, 40.758, True, 48296), (-73.7781, 40.6413, True, 71694), (-74.0493, 40.9994, True, 0),
          (-73.7007, 40.5006, True, 99999), (-73.9, 41.0, True, 107), (-73.9, 40.5, True, 100107),
          (-73.7, 40.75, False, 50250), (-74.05, 40.75, False, 49999), (73.9855, 40.758, False, 48296)]


def test_geofence_and_cells(spark):
    df = spark.createDataFrame([(i, p[0], p[1]) for i, p in enumerate(POINTS)], "id long, lon float, lat float")
    out = df.select("id", geo.inside("lon", "lat").alias("inside"), geo.cell("lon", "lat").alias("cell")).orderBy("id")
    assert [(r.inside, r.cell) for r in out.collect()] == [(p[2], p[3]) for p in POINTS]


def test_sql_geofence_function_rejects_nan_and_null(spark):
    register_geo_functions(spark)
    got = spark.sql("SELECT is_in_nyc(CAST(-73.9 AS FLOAT), CAST(40.7 AS FLOAT)) AS a, "
                    "is_in_nyc(CAST('NaN' AS FLOAT), CAST(40.7 AS FLOAT)) AS b, "
                    "is_in_nyc(NULL, CAST(40.7 AS FLOAT)) AS c").first()
    assert (got.a, got.b, got.c) == (True, False, False)


def test_every_cell_center_maps_back(spark):
    cells = spark.range(0, 250 * 400).select(F.col("id").cast("int").alias("cell"))
    back = cells.select("cell", geo.cell(geo.center_lon("cell"), geo.center_lat("cell")).alias("again"))
    assert back.where(F.col("cell") != F.col("again")).count() == 0
    first = cells.where("cell = 48296").select(geo.center_lon("cell"), geo.center_lat("cell")).first()
    assert math.isclose(first[0], -73.984901, abs_tol=1e-5) and math.isclose(first[1], 40.758125, abs_tol=1e-5)


TRIPS = [((-73.9, 40.75), (-73.8, 40.75), 10.979511, 8.352027, 359, 0),
         ((-73.9, 40.75), (-73.9, 40.65), 11.024832, 11.024832, 89, 90),
         ((-73.9, 40.75), (-74.0, 40.75), 10.979511, 8.352027, 179, 180),
         ((-73.9, 40.75), (-73.9, 40.85), 11.024832, 11.024832, 269, 270),
         ((-73.9, 40.75), (-73.9, 40.75), 0.0, 0.0, 359, 0),
         ((-73.9855, 40.758), (-73.7781, 40.6413), 25.842903, 21.600325, 29, 36)]


def test_distance_and_heading(spark):
    df = spark.createDataFrame([(i, a[0], a[1], b[0], b[1]) for i, (a, b, *_rest) in enumerate(TRIPS)],
                               "id long, lon1 float, lat1 float, lon2 float, lat2 float")
    args = ("lon1", "lat1", "lon2", "lat2")
    out = df.select("id", geo.distance_km(*args).alias("d"), geo.distance_km(*args, corrected=True).alias("dc"),
                    geo.heading(*args).alias("h"), geo.heading_corrected(*args).alias("hc")).orderBy("id").collect()
    for r, (_a, _b, d, dc, h, hc) in zip(out, TRIPS):
        assert math.isclose(r.d, d, abs_tol=1e-5) and math.isclose(r.dc, dc, abs_tol=1e-5)
        assert (r.h, r.hc) == (h, hc)


def _center(x, y):
    return (-(74.05 - x * 0.0014 - 0.0007), 41.0 - y * 0.00125 - 0.000625)


PATHS = [((0, 0), (0, 0), [0], [0]), ((0, 0), (3, 0), [0, 1, 2, 3], [0, 1, 2, 3]),
         ((3, 0), (0, 0), [0, 1, 2, 3], [0, 1, 2, 3]), ((0, 0), (0, 2), [0, 250, 500], [0, 250, 500]),
         ((0, 2), (0, 0), [500, 250, 0], [500, 250, 0]), ((0, 0), (2, 2), [0, 251, 502], [0, 251, 502]),
         ((0, 0), (2, 1), [0, 1, 251, 252], [0, 1, 251, 252]), ((0, 1), (2, 0), [250, 251, 1, 2], [250, 251, 1, 2]),
         ((0, 1), (1, 0), [250, 2], [250, 1]), ((0, 2), (2, 0), [500, 252, 2], [500, 251, 2])]


@pytest.mark.parametrize("vectorized", [True, False])
def test_paths_between_cell_centres(spark, vectorized):
    data = [(i, *_center(*a), *_center(*b)) for i, (a, b, _d, _c) in enumerate(PATHS)]
    df = spark.createDataFrame(data, "id long, lon1 float, lat1 float, lon2 float, lat2 float")
    walk = geo.path_cells if vectorized else geo.path_cells_expr
    if vectorized:
        from eventide.session import ship_package

        ship_package(spark)
    args = ("lon1", "lat1", "lon2", "lat2")
    out = df.select("id", walk(*args).alias("d"), walk(*args, corrected=True).alias("c")).orderBy("id").collect()
    assert [list(r.d) for r in out] == [p[2] for p in PATHS]
    assert [list(r.c) for r in out] == [p[3] for p in PATHS]


def test_corrected_paths_are_connected(spark, odd):
    from eventide.plans import geo_jobs

    paths = geo_jobs.trip_cell_paths_corrected(spark, odd).collect()
    assert paths
    for r in paths:
        cells = list(r.cells)
        for a, b in zip(cells, cells[1:]):
            dx, dy = abs(a % 250 - b % 250), abs(a // 250 - b // 250)
            assert max(dx, dy) == 1


def test_split_sends_each_row_to_its_first_branch(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 100), (4, 999), (5, 1000)], "order_id long, price int")
    parts = rows.split_by(df, order_jobs.price_bands())
    got = {b: sorted(r.order_id for r in d.collect()) for b, d in parts.items()}
    assert got == {"unpriced": [1], "low": [2], "mid": [3, 4], "high": [5]}
