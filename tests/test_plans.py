"""Plan checks: column-expression jobs stay in the JVM, and filters and projections reach the scan."""

import pytest

from eventide.plans import car_jobs, geo_jobs, order_jobs, text_jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JVM_JOBS = [text_jobs.word_count, text_jobs.line_tokens, text_jobs.top_words_per_doc,
            order_jobs.product_price_max, order_jobs.customer_running_spend, order_jobs.product_price_leader_table,
            order_jobs.two_tier_order_pricing_table, order_jobs.vip_share_per_product, order_jobs.sliding_order_revenue,
            car_jobs.car_odometer, car_jobs.trailing_top_speed, car_jobs.trailing_minute_speed, car_jobs.late_readings,
            car_jobs.car_drive_sessions, car_jobs.reading_position_join_table, geo_jobs.cell_density,
            geo_jobs.trip_distance_km, geo_jobs.trip_heading, geo_jobs.hot_cells_hourly, geo_jobs.trip_endpoints]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_JOBS, ids=[j.__name__ for j in JVM_JOBS])
def test_no_python_in_plan(spark, small, job):
    plan = _plan(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_geofence_reaches_the_scan(spark, small):
    plan = _plan(geo_jobs.cell_density(spark, small))
    assert "PushedFilters: [IsNotNull(lon), IsNotNull(lat), GreaterThan(lon,-74.05)" in plan
    assert "ReadSchema: struct<lon:float,lat:float>" in plan


def test_counts_combine_before_the_shuffle(spark, small):
    plan = _plan(text_jobs.word_count(spark, small))
    assert "partial_count" in plan and "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize("job", [geo_jobs.cell_speed_map, car_jobs.nyc_speed_by_car], ids=lambda j: j.__name__)
def test_band_joins_are_not_broadcast(spark, small, job):
    plan = _plan(job(spark, small))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan, plan


@pytest.mark.parametrize("job", [geo_jobs.path_traffic_corrected, geo_jobs.cell_speed_map], ids=lambda j: j.__name__)
def test_every_path_is_walked_once(spark, small, job):
    assert _plan(job(spark, small)).count("ArrowEvalPython [") == 1
