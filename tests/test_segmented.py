"""The segmented trigger and top-speed window equal the ordered scans, whatever the segment sizes."""

import math
import random

import pytest

from eventide.operators import segmented, triggers
from eventide.plans import car_jobs
from tests.conftest import assert_same, rows_of


@pytest.mark.parametrize("seg", [500_000, 300, 7])
def test_segmented_firings_match_sql(spark, odd, seg):
    r = spark.read.parquet(f"{odd}/car_readings.parquet")
    out = segmented.segmented_firings(r, segment_rows=seg)
    assert_same(out, odd, car_jobs.DISTANCE_TRIGGER_FIRINGS_SQL)


def steps_and_falls() -> list[tuple]:
    """Steady steps, falling measures, gaps in the ids and values that are not numbers."""
    rng = random.Random(3)
    data = [(1, i, float(10 * i)) for i in range(200)] + [(2, i, float(7 * i)) for i in range(50)]
    level = 0.0
    for i in range(400):
        level += rng.choice([-60.0, -5.0, 0.1, 3.0, 20.0, 55.0])
        data.append((3, i * i, level if i % 17 != 5 else math.nan))
    return data + [(4, 0, math.nan), *((4, i, 100.0 * i) for i in range(1, 30))]


@pytest.mark.parametrize("seg", [33, 4])
def test_segments_fire_like_one_scan(spark, seg):
    df = spark.createDataFrame(steps_and_falls(), "car_id int, reading_id long, distance double")
    want = triggers.distance_firings(df).toPandas()
    got = segmented.segmented_firings(df, segment_rows=seg).toPandas()
    cols = list(want.columns)
    assert set(want.car_id) == {1, 2, 3}
    assert rows_of(got, cols) == rows_of(want, cols)


def test_string_keys(spark):
    data = [(f"car {k}", i, float(v)) for k, i, v in steps_and_falls()]
    df = spark.createDataFrame(data, "name string, at long, metres double")
    want = triggers.distance_firings(df, "name", "at", "metres").toPandas()
    got = segmented.segmented_firings(df, "name", "at", "metres", segment_rows=20).toPandas()
    assert list(got.columns) == ["at", "name", "metres", "anchor"]
    assert rows_of(got, list(got.columns)) == rows_of(want, list(got.columns))


@pytest.mark.parametrize("horizon,seg", [(10, 500_000), (10_000, 150), (500, 60)])
def test_segmented_top_speed_equals_scan(spark, odd, horizon, seg):
    r = spark.read.parquet(f"{odd}/car_readings.parquet")
    want = triggers.top_speed(r, horizon).toPandas()
    got = segmented.segmented_top_speed(r, horizon, segment_rows=seg, bucket_width=5_000).toPandas()
    cols = list(want.columns)
    assert len(want) > 0
    assert rows_of(got, cols) == rows_of(want, cols)


def test_large_ids_stay_exact(spark):
    base = 2**53 + 1
    data = [(1, base + 2 * i, float(30 * i)) for i in range(200)]
    df = spark.createDataFrame(data, "car_id int, reading_id long, distance double")
    got = segmented.segmented_firings(df, segment_rows=40).toPandas()
    want = triggers.distance_firings(df).toPandas()
    assert sorted(got.reading_id) == sorted(want.reading_id) == [base + 4 * i for i in range(1, 100)]
