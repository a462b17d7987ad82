"""Every table job equals its DuckDB statement on the odd tables (nulls, copies, repeated keys)."""

import pytest

from eventide.plans import car_jobs, geo_jobs, order_jobs, report_jobs
from tests.conftest import assert_same

CASES = [
    (order_jobs.product_price_max, order_jobs.PRODUCT_PRICE_MAX_SQL),
    (order_jobs.customer_spend_total, order_jobs.CUSTOMER_SPEND_TOTAL_SQL),
    (order_jobs.customer_running_spend, order_jobs.CUSTOMER_RUNNING_SPEND_SQL),
    (order_jobs.daily_price_leaders, order_jobs.DAILY_PRICE_LEADERS_SQL),
    (order_jobs.product_price_leader_table, order_jobs.PRODUCT_PRICE_LEADER_SQL),
    (order_jobs.two_tier_order_pricing_table, order_jobs.TWO_TIER_ORDER_PRICING_SQL),
    (order_jobs.vip_share_per_product, order_jobs.VIP_SHARE_PER_PRODUCT_SQL),
    (order_jobs.merged_order_stream, order_jobs.MERGED_ORDER_STREAM_SQL),
    (order_jobs.valid_order_projection, order_jobs.VALID_ORDER_PROJECTION_SQL),
    (order_jobs.split_orders_by_price_band, order_jobs.SPLIT_ORDERS_BY_PRICE_BAND_SQL),
    (order_jobs.approx_distinct_customers, order_jobs.APPROX_DISTINCT_CUSTOMERS_SQL),
    (car_jobs.car_odometer, car_jobs.CAR_ODOMETER_SQL),
    (car_jobs.car_speed_reduce, car_jobs.CAR_SPEED_REDUCE_SQL),
    (car_jobs.speed_band_counts, car_jobs.SPEED_BAND_COUNTS_SQL),
    (car_jobs.car_daily_distance, car_jobs.CAR_DAILY_DISTANCE_SQL),
    (car_jobs.gateway_watermark, car_jobs.GATEWAY_WATERMARK_SQL),
    (car_jobs.late_readings, car_jobs.LATE_READINGS_SQL),
    (car_jobs.gateway_late_report, car_jobs.GATEWAY_LATE_REPORT_SQL),
    (car_jobs.tumbling_speed_stats, car_jobs.TUMBLING_SPEED_STATS_SQL),
    (car_jobs.car_drive_sessions, car_jobs.CAR_DRIVE_SESSIONS_SQL),
    (car_jobs.car_idle_gaps, car_jobs.CAR_IDLE_GAPS_SQL),
    (car_jobs.readings_time_ordered, car_jobs.READINGS_TIME_ORDERED_SQL),
    (car_jobs.trailing_minute_speed, car_jobs.TRAILING_MINUTE_SPEED_SQL),
    (car_jobs.trailing_top_speed, car_jobs.TRAILING_TOP_SPEED_SQL),
    (car_jobs.reading_position_join_table, car_jobs.READING_POSITION_JOIN_SQL),
    (car_jobs.nyc_speed_by_car, car_jobs.NYC_SPEED_BY_CAR_SQL),
    (car_jobs.distance_trigger_firings, car_jobs.DISTANCE_TRIGGER_FIRINGS_SQL),
    (car_jobs.trip_start_reading, car_jobs.TRIP_START_READING_SQL),
    (geo_jobs.trips_inside_nyc, geo_jobs.TRIPS_INSIDE_NYC_SQL),
    (geo_jobs.sql_geofence_function, geo_jobs.SQL_GEOFENCE_FUNCTION_SQL),
    (geo_jobs.cell_density, geo_jobs.CELL_DENSITY_SQL),
    (geo_jobs.cell_density_centers, geo_jobs.CELL_DENSITY_CENTERS_SQL),
    (geo_jobs.hot_cells_hourly, geo_jobs.HOT_CELLS_HOURLY_SQL),
    (geo_jobs.trip_distance_km, geo_jobs.TRIP_DISTANCE_KM_SQL),
    (geo_jobs.trip_heading, geo_jobs.TRIP_HEADING_SQL),
    (geo_jobs.trip_cell_paths, geo_jobs.TRIP_CELL_PATHS_SQL),
    (geo_jobs.trip_cell_paths_corrected, geo_jobs.TRIP_CELL_PATHS_CORRECTED_SQL),
    (geo_jobs.path_traffic, geo_jobs.PATH_TRAFFIC_SQL),
    (geo_jobs.path_traffic_corrected, geo_jobs.PATH_TRAFFIC_CORRECTED_SQL),
    (geo_jobs.top_traffic_cells, geo_jobs.TOP_TRAFFIC_CELLS_SQL),
    (geo_jobs.trip_endpoints, geo_jobs.TRIP_ENDPOINTS_SQL),
    (geo_jobs.cell_speed_map, geo_jobs.CELL_SPEED_MAP_SQL),
    (geo_jobs.busy_pickup_zones, geo_jobs.BUSY_PICKUP_ZONES_SQL),
    (geo_jobs.nearest_car_at_pickup, geo_jobs.NEAREST_CAR_AT_PICKUP_SQL),
    (report_jobs.daily_product_sales, report_jobs.DAILY_PRODUCT_SALES_SQL),
    (report_jobs.fleet_daily_report, report_jobs.FLEET_DAILY_REPORT_SQL),
    (report_jobs.drive_logbook, report_jobs.DRIVE_LOGBOOK_SQL),
    (report_jobs.geofence_visits, report_jobs.GEOFENCE_VISITS_SQL),
    (report_jobs.products_bought_together, report_jobs.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("corrected", [False, True])
def test_expression_walk_matches_sql(spark, odd, corrected):
    trips = spark.read.parquet(f"{odd}/trips.parquet")
    sql = geo_jobs.TRIP_CELL_PATHS_CORRECTED_SQL if corrected else geo_jobs.TRIP_CELL_PATHS_SQL
    assert_same(geo_jobs.cell_paths(trips, corrected, vectorized=False), odd, sql)
