"""Generic operators: each equals a direct formulation on the odd tables."""

import pytest
from pyspark.sql import functions as F

from eventide.operators import geo_ops, timeops, triggers
from eventide.plans import car_jobs, geo_jobs
from tests.conftest import assert_same


def test_trailing_max_by_equals_the_ten_second_job(spark, odd):
    r = spark.read.parquet(f"{odd}/car_readings.parquet")
    out = timeops.trailing_max_by(r, "car_id", "ts_ms", "speed", "reading_id", 10_000)
    got = out.select("reading_id", "car_id", "ts_ms", F.col("top_reading_id"), F.col("top_speed"))
    assert_same(got, odd, car_jobs.TRAILING_TOP_SPEED_SQL)


def test_over_time_equals_the_minute_job(spark, odd):
    r = spark.read.parquet(f"{odd}/car_readings.parquet")
    out = timeops.over_time(r, "car_id", "ts_ms", 60_000, {"readings_1m": F.count(F.lit(1)),
                                                           "avg_speed_1m": F.avg("speed")})
    assert_same(out.select("reading_id", "car_id", "ts_ms", "readings_1m", "avg_speed_1m"), odd,
                car_jobs.TRAILING_MINUTE_SPEED_SQL)


def test_sort_by_time(spark, odd):
    r = spark.read.parquet(f"{odd}/car_readings.parquet").select("reading_id", "car_id", "speed", "ts_ms")
    out = timeops.sort_by_time(r, "ts_ms", "reading_id")
    assert_same(out.select("position", "reading_id", "car_id", "speed", "ts_ms"), odd, car_jobs.READINGS_TIME_ORDERED_SQL)


def test_combined_watermark(spark, odd):
    r = spark.read.parquet(f"{odd}/car_readings.parquet")
    assert_same(timeops.combined_watermark(r, "gateway", "ts_ms"), odd, car_jobs.GATEWAY_WATERMARK_SQL)


def test_distance_trigger(spark, odd):
    r = spark.read.parquet(f"{odd}/car_readings.parquet")
    assert_same(triggers.distance_firings(r), odd,
                car_jobs.DISTANCE_TRIGGER_FIRINGS_SQL)


def test_geo_operators(spark, odd):
    points = spark.read.parquet(f"{odd}/car_positions.parquet")
    assert_same(geo_ops.cell_density(points), odd, geo_jobs.CELL_DENSITY_SQL)
    assert_same(geo_ops.with_cell_centers(geo_ops.cell_density(points)), odd, geo_jobs.CELL_DENSITY_CENTERS_SQL)
    trips = spark.read.parquet(f"{odd}/trips.parquet")
    assert_same(geo_ops.path_traffic(trips, corrected=True), odd, geo_jobs.PATH_TRAFFIC_CORRECTED_SQL)
    d = geo_ops.trip_directions(geo_ops.trip_distances(trips), corrected=False)
    assert_same(d.select("trip_id", "heading"), odd,
                f"SELECT trip_id, heading FROM ({geo_jobs.TRIP_HEADING_SQL})")


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_visits_equal_a_plain_walk(spark, width):
    """Random fixes made up for the test, with equal times; a visit needs two fixes in a row to begin or end."""
    import random

    from eventide.operators.visits import visits

    rng = random.Random(width)
    rows = [(car, rng.randrange(60), 100 * car + i, rng.random() < 0.5) for car in range(12) for i in range(rng.randrange(1, 40))]
    want = []
    for car in range(12):
        walk = sorted(r for r in rows if r[0] == car)
        number, visit = 0, None
        for i, (_, ts, _, inside) in enumerate(walk):
            sure = i + 1 < len(walk) and walk[i + 1][3] == inside
            if sure and inside and visit is None:
                number += 1
                visit = [car, number, ts, None, 0, 0]
                want.append(visit)
            elif sure and not inside and visit is not None:
                visit[3], visit = ts, None
            if visit is not None:
                visit[4 if inside else 5] += 1
    fixes = spark.createDataFrame(rows, "car int, ts long, id long, inside boolean")
    assert sorted(map(list, visits(fixes, "car", "ts", "id", F.col("inside"), width).collect())) == sorted(want)
