"""Geo jobs over ``car_positions`` and ``trips``: geofence, cell density, paths, distance, heading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions.sql import register_geo_functions
from eventide.operators import nearest, rows
from eventide.session import ship_package
from eventide.sources.tables import load

# DuckDB statements use the same formulas; decimal literals are cast to DOUBLE explicitly, and NaN is
# recognised from its text form, because DuckDB folds isnan() to false from Parquet column statistics.
_INSIDE = ("({lon} IS NOT NULL AND {lat} IS NOT NULL AND NOT (lower({lon}::VARCHAR) = 'nan') AND NOT (lower({lat}::VARCHAR) = 'nan') "
           "AND {lon}::DOUBLE >= -74.05::DOUBLE AND {lon}::DOUBLE <= -73.7::DOUBLE "
           "AND {lat}::DOUBLE >= 40.5::DOUBLE AND {lat}::DOUBLE <= 41.0::DOUBLE)")
_X = "floor((74.05::DOUBLE - abs({lon}::DOUBLE)) / 0.0014::DOUBLE)::INTEGER"
_Y = "floor((41.0::DOUBLE - {lat}::DOUBLE) / 0.00125::DOUBLE)::INTEGER"
_CELL = f"({_X} + 250 * {_Y})"
_CENTER_LON = "(-(74.05::DOUBLE - ({c} % 250) * 0.0014::DOUBLE - 0.0007::DOUBLE))::FLOAT"
_CENTER_LAT = "(41.0::DOUBLE - ({c} // 250) * 0.00125::DOUBLE - 0.000625::DOUBLE)::FLOAT"

TRIPS_INSIDE_NYC_SQL = f"""
SELECT * FROM trips
WHERE {_INSIDE.format(lon='lon1', lat='lat1')} AND {_INSIDE.format(lon='lon2', lat='lat2')}
"""

SQL_GEOFENCE_FUNCTION_SQL = f"""
SELECT * FROM car_positions WHERE {_INSIDE.format(lon='lon', lat='lat')}
"""

CELL_DENSITY_SQL = f"""
SELECT {_CELL.format(lon='lon', lat='lat')} AS cell, count(*)::BIGINT AS points
FROM car_positions WHERE {_INSIDE.format(lon='lon', lat='lat')} GROUP BY cell
"""

CELL_DENSITY_CENTERS_SQL = f"""
SELECT cell, points, {_CENTER_LON.format(c='cell')} AS center_lon, {_CENTER_LAT.format(c='cell')} AS center_lat
FROM ({CELL_DENSITY_SQL})
"""

HOT_CELLS_HOURLY_SQL = f"""
SELECT epoch_ms((ts_ms // 3600000) * 3600000) AS hour_start, {_CELL.format(lon='lon', lat='lat')} AS cell,
       count(*)::BIGINT AS points
FROM car_positions WHERE {_INSIDE.format(lon='lon', lat='lat')} GROUP BY ALL
"""

BUSY_PICKUP_ZONES_SQL = f"""
WITH RECURSIVE cells AS (
  SELECT {_CELL.format(lon='lon1', lat='lat1')} AS cell, count(DISTINCT trip_id)::BIGINT AS n
  FROM trips WHERE {_INSIDE.format(lon='lon1', lat='lat1')} GROUP BY 1),
busy AS (SELECT * FROM cells WHERE n * (SELECT count(*) FROM cells) >= 2 * (SELECT sum(n) FROM cells)),
touching AS (SELECT a.cell AS a, b.cell AS b FROM busy a JOIN busy b
             ON abs(a.cell % 250 - b.cell % 250) <= 1 AND abs(a.cell // 250 - b.cell // 250) <= 1),
linked(a, b) AS (SELECT a, b FROM touching UNION SELECT l.a, t.b FROM linked l JOIN touching t ON l.b = t.a),
zones AS (SELECT a AS cell, min(b) AS zone FROM linked GROUP BY a)
SELECT zone, count(*)::BIGINT AS cells, sum(n)::BIGINT AS pickups, arg_max(cell, n * 1000000 - cell) AS top_cell
FROM zones JOIN busy USING (cell) GROUP BY zone
"""

NEAREST_CAR_AT_PICKUP_SQL = f"""
WITH starts AS (SELECT DISTINCT trip_id, pickup_ts, lon1, lat1 FROM trips WHERE {_INSIDE.format(lon='lon1', lat='lat1')}),
fixes AS (SELECT DISTINCT * FROM car_positions WHERE car_id IS NOT NULL AND {_INSIDE.format(lon='lon', lat='lat')}),
near AS (
  SELECT trip_id, car_id, arg_max(struct_pack(p := point_id, lon := lon, lat := lat), ts_ms::HUGEINT * 1000000000000 + point_id) AS f,
         any_value(lon1) AS lon1, any_value(lat1) AS lat1
  FROM starts JOIN fixes ON ts_ms * 1000 BETWEEN epoch_us(pickup_ts) - 300000000 AND epoch_us(pickup_ts) GROUP BY trip_id, car_id),
measured AS (
  SELECT trip_id, car_id, f.p AS point_id, (f.lat - lat1)::DOUBLE AS a, (f.lon - lon1)::DOUBLE * cos(radians(lat1::DOUBLE)) AS b FROM near),
best AS (SELECT *, 110.25::DOUBLE * sqrt(a * a + b * b) AS km,
                row_number() OVER (PARTITION BY trip_id ORDER BY 110.25::DOUBLE * sqrt(a * a + b * b), car_id) AS place FROM measured)
SELECT s.trip_id, car_id AS near_car_id, point_id, km AS distance_km
FROM starts s LEFT JOIN best b ON b.trip_id = s.trip_id AND place = 1
"""

TRIP_DISTANCE_KM_SQL = """
SELECT trip_id,
  CASE WHEN ok THEN 110.25::DOUBLE * sqrt(a * a + (d * cos(lat2::DOUBLE)) * (d * cos(lat2::DOUBLE))) END AS distance_km,
  CASE WHEN ok THEN 110.25::DOUBLE * sqrt(a * a + (d * cos(radians(lat2::DOUBLE))) * (d * cos(radians(lat2::DOUBLE)))) END
    AS distance_km_corrected
FROM (SELECT trip_id, lat2, (lat1 - lat2)::DOUBLE AS a, (lon1 - lon2)::DOUBLE AS d,
             coalesce(NOT ((lower(lon1::VARCHAR) = 'nan') OR (lower(lat1::VARCHAR) = 'nan') OR (lower(lon2::VARCHAR) = 'nan') OR (lower(lat2::VARCHAR) = 'nan')), false) AS ok
      FROM trips)
"""

TRIP_HEADING_SQL = """
SELECT trip_id,
  CASE WHEN ok THEN trunc(degrees(atan2(a, d * cos(lat1::DOUBLE))))::INTEGER + 179 END AS heading,
  CASE WHEN ok THEN (((floor(-degrees(atan2(a + 0.0::DOUBLE, d * cos(radians(lat1::DOUBLE)) + 0.0::DOUBLE)))::INTEGER
                      % 360) + 360) % 360) END AS heading_corrected
FROM (SELECT trip_id, CASE WHEN ok THEN lat1 END AS lat1, CASE WHEN ok THEN (lat2 - lat1)::DOUBLE END AS a,
             CASE WHEN ok THEN (lon2 - lon1)::DOUBLE END AS d, ok
      FROM (SELECT *, coalesce(NOT ((lower(lon1::VARCHAR) = 'nan') OR (lower(lat1::VARCHAR) = 'nan') OR (lower(lon2::VARCHAR) = 'nan') OR (lower(lat2::VARCHAR) = 'nan')), false) AS ok
            FROM trips))
"""


def _walk_sql(corrected: bool) -> str:
    if corrected:
        dn_x = "CASE WHEN diag_dn OR t_dn > y THEN x + 1 ELSE x END"
        dn_y = "CASE WHEN diag_dn THEN y - 1 WHEN t_dn > y THEN y ELSE y - 1 END"
    else:
        ya = "(CASE WHEN diag_dn THEN y - 1 ELSE y END)"
        xa = "(CASE WHEN diag_dn THEN x + 1 ELSE x END)"
        dn_x = f"CASE WHEN t_dn > {ya} THEN {xa} + 1 ELSE {xa} END"
        dn_y = f"CASE WHEN t_dn > {ya} THEN {ya} ELSE {ya} - 1 END"
    up_x = "CASE WHEN diag_up OR t_up < y THEN x + 1 ELSE x END"
    up_y = "CASE WHEN diag_up THEN y + 1 WHEN t_up < y THEN y ELSE y + 1 END"
    ends = (f"SELECT trip_id, {_X.format(lon='lon1')} AS x1, {_Y.format(lat='lat1')} AS y1, "
            f"{_X.format(lon='lon2')} AS x2, {_Y.format(lat='lat2')} AS y2 FROM ({TRIPS_INSIDE_NYC_SQL})")
    return f"""
WITH RECURSIVE base AS (
  SELECT row_number() OVER () AS rid, trip_id, xs, ys, xe, ye,
         (ye - ys)::DOUBLE / ((xe - xs)::DOUBLE + 1e-8) AS m
  FROM (SELECT trip_id,
               CASE WHEN x1 <= x2 THEN x1 ELSE x2 END AS xs, CASE WHEN x1 <= x2 THEN y1 ELSE y2 END AS ys,
               CASE WHEN x1 <= x2 THEN x2 ELSE x1 END AS xe, CASE WHEN x1 <= x2 THEN y2 ELSE y1 END AS ye
        FROM ({ends}))),
walk AS (
  SELECT rid, xs AS x, ys AS y, 0 AS step, [xs + 250 * ys] AS cells FROM base
  UNION ALL
  SELECT rid, nx, ny, step + 1, list_append(cells, nx + 250 * ny) FROM (
    SELECT rid, step, cells,
           CASE WHEN m > 0 THEN {up_x} ELSE {dn_x} END AS nx,
           CASE WHEN m > 0 THEN {up_y} ELSE {dn_y} END AS ny
    FROM (SELECT w.rid, w.step, w.cells, w.x, w.y, b.m, t_up, t_dn,
                 t_up > w.y - 0.05::DOUBLE AND t_up < w.y + 0.05::DOUBLE AS diag_up,
                 t_dn > w.y - 0.05::DOUBLE AND t_dn < w.y + 0.05::DOUBLE AS diag_dn
          FROM walk w JOIN base b USING (rid),
               LATERAL (SELECT ((w.x - b.xs)::DOUBLE + 0.5::DOUBLE) * b.m + b.ys - 0.5::DOUBLE AS t_up,
                               ((w.x - b.xs)::DOUBLE + 0.5::DOUBLE) * b.m + b.ys + 0.5::DOUBLE AS t_dn)
          WHERE w.x < b.xe OR w.y <> b.ye)))
SELECT b.trip_id, arg_max(w.cells, w.step) AS cells FROM walk w JOIN base b USING (rid) GROUP BY b.rid, b.trip_id
"""


TRIP_CELL_PATHS_SQL = _walk_sql(False)
TRIP_CELL_PATHS_CORRECTED_SQL = _walk_sql(True)
PATH_TRAFFIC_SQL = f"SELECT cell, count(*)::BIGINT AS trips FROM (SELECT unnest(cells) AS cell FROM ({TRIP_CELL_PATHS_SQL})) GROUP BY cell"
PATH_TRAFFIC_CORRECTED_SQL = (f"SELECT cell, count(*)::BIGINT AS trips FROM (SELECT unnest(cells) AS cell "
                              f"FROM ({TRIP_CELL_PATHS_CORRECTED_SQL})) GROUP BY cell")
TOP_TRAFFIC_CELLS_SQL = f"""
SELECT rank::INTEGER AS rank, cell, trips, {_CENTER_LON.format(c='cell')} AS center_lon,
       {_CENTER_LAT.format(c='cell')} AS center_lat
FROM (SELECT cell, trips, row_number() OVER (ORDER BY trips DESC, cell) AS rank FROM ({PATH_TRAFFIC_CORRECTED_SQL}))
WHERE rank <= 100
"""

TRIP_ENDPOINTS_SQL = """
SELECT trip_id, car_id, 'start' AS end_kind, lon1 AS lon, lat1 AS lat FROM trips
UNION ALL
SELECT trip_id, car_id, 'end' AS end_kind, lon2 AS lon, lat2 AS lat FROM trips
"""


def positions(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "car_positions")


def trips(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "trips")


def inside_trips(df: DataFrame) -> DataFrame:
    """Trips whose start and end both lie inside the box."""
    return df.where(geo.inside("lon1", "lat1") & geo.inside("lon2", "lat2"))


def trips_inside_nyc(spark: SparkSession, root: str) -> DataFrame:
    return inside_trips(trips(spark, root))


def density(points: DataFrame) -> DataFrame:
    """Inside points per cell."""
    kept = points.where(geo.inside("lon", "lat")).select(geo.cell("lon", "lat").alias("cell"))
    return kept.groupBy("cell").agg(F.count(F.lit(1)).alias("points"))


def cell_density(spark: SparkSession, root: str) -> DataFrame:
    return density(positions(spark, root))


def with_cell_centers(cells: DataFrame, col: str = "cell") -> DataFrame:
    """Adds the centre coordinates of each cell."""
    return cells.withColumn("center_lon", geo.center_lon(col)).withColumn("center_lat", geo.center_lat(col))


def cell_density_centers(spark: SparkSession, root: str) -> DataFrame:
    return with_cell_centers(density(positions(spark, root)))


def hot_cells_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Inside positions per hour of event time and cell."""
    pts = positions(spark, root).where(geo.inside("lon", "lat"))
    hour = F.timestamp_millis(F.floor(F.col("ts_ms") / F.lit(3_600_000)) * F.lit(3_600_000))
    return (pts.select(hour.alias("hour_start"), geo.cell("lon", "lat").alias("cell"))
            .groupBy("hour_start", "cell").agg(F.count(F.lit(1)).alias("points")))


def cell_paths(df: DataFrame, corrected: bool, vectorized: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Every inside trip with the list of cells its straight path crosses, and its columns ``keep``.

    ``vectorized=False`` runs the walk as a pure column expression instead of the numpy kernel.
    """
    if vectorized:
        ship_package(df.sparkSession)
    walk = geo.path_cells if vectorized else geo.path_cells_expr
    return inside_trips(df).select("trip_id", *keep, walk("lon1", "lat1", "lon2", "lat2", corrected).alias("cells"))


def trip_cell_paths(spark: SparkSession, root: str) -> DataFrame:
    return cell_paths(trips(spark, root), False)


def trip_cell_paths_corrected(spark: SparkSession, root: str) -> DataFrame:
    return cell_paths(trips(spark, root), True)


def traffic(df: DataFrame, corrected: bool) -> DataFrame:
    """Path entries per cell over all inside trips (partial counts combine before the shuffle)."""
    cells = cell_paths(df, corrected).select(geo.cells_of("cells").alias("cell"))
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("trips"))


def path_traffic(spark: SparkSession, root: str) -> DataFrame:
    return traffic(trips(spark, root), False)


def path_traffic_corrected(spark: SparkSession, root: str) -> DataFrame:
    return traffic(trips(spark, root), True)


def top_traffic_cells(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` cells crossed most often (corrected paths), with their centres.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged once, so only ``n`` rows per
    partition move; the rank is numbered over those ``n`` rows.
    """
    top = traffic(trips(spark, root), True).orderBy(F.col("trips").desc(), F.col("cell").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("trips").desc(), F.col("cell").asc())))
    return with_cell_centers(ranked.select(F.col("rank").cast("int"), "cell", "trips"))


def trip_distance_km(spark: SparkSession, root: str) -> DataFrame:
    t = trips(spark, root)
    return t.select("trip_id", geo.distance_km("lon1", "lat1", "lon2", "lat2").alias("distance_km"),
                    geo.distance_km("lon1", "lat1", "lon2", "lat2", True).alias("distance_km_corrected"))


def trip_heading(spark: SparkSession, root: str) -> DataFrame:
    t = trips(spark, root)
    return t.select("trip_id", geo.heading("lon1", "lat1", "lon2", "lat2").alias("heading"),
                    geo.heading_corrected("lon1", "lat1", "lon2", "lat2").alias("heading_corrected"))


def sql_geofence_function(spark: SparkSession, root: str) -> DataFrame:
    """The geofence registered as the SQL function ``is_in_nyc`` and called from SQL text."""
    register_geo_functions(spark)
    positions(spark, root).createOrReplaceTempView("car_positions")
    return spark.sql("SELECT * FROM car_positions WHERE is_in_nyc(lon, lat)")


def endpoints(df: DataFrame) -> DataFrame:
    """Every trip as two point rows, its start and its end."""
    def both_ends(trip_id, car_id, lon1, lat1, lon2, lat2):
        def end(kind, lon, lat):
            return F.struct(trip_id.alias("trip_id"), car_id.alias("car_id"), F.lit(kind).alias("end_kind"),
                            lon.alias("lon"), lat.alias("lat"))
        return F.array(end("start", lon1, lat1), end("end", lon2, lat2))

    return rows.flat_map(df, both_ends, "trip_id", "car_id", "lon1", "lat1", "lon2", "lat2")


def trip_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return endpoints(trips(spark, root))


CELL_SPEED_MAP_SQL = f"""
WITH speeds AS (
  SELECT t.trip_id, avg(r.speed) AS trip_speed
  FROM (SELECT DISTINCT trip_id, car_id, pickup_ts FROM trips) t
  JOIN car_readings r
    ON r.car_id = t.car_id AND abs(r.ts_ms - epoch_ms(t.pickup_ts)) <= 60000
  WHERE r.speed IS NOT NULL
  GROUP BY t.trip_id),
cells AS (SELECT trip_id, unnest(cells) AS cell FROM ({TRIP_CELL_PATHS_CORRECTED_SQL}))
SELECT cell, count(*)::BIGINT AS trips, avg(trip_speed) AS avg_speed
FROM cells JOIN speeds USING (trip_id)
GROUP BY cell
"""


def cell_speed_map(spark: SparkSession, root: str) -> DataFrame:
    """Per grid cell: the inside trips whose corrected path crosses it (each crossing once per trip
    row) and the mean speed of those trips, a trip's speed being the mean non-null speed of its car's
    readings within one minute of the pickup time. Trips without such readings are left out.

    The readings are matched by a band join on car and time (``operators.joins.band_join``), which
    copies the far fewer pickups into neighbouring time bands; a
    trip's speed is computed once per distinct trip and joined to the trips before their paths are
    walked, so the many path cells are only counted.
    """
    from eventide.operators import joins

    t = trips(spark, root)
    pickups = (t.where(F.col("car_id").isNotNull()).select("trip_id", "car_id", "pickup_ts").distinct()
               .withColumn("pickup_ms", F.unix_millis("pickup_ts")))
    readings = (load(spark, root, "car_readings").where(F.col("speed").isNotNull())
                .select(F.col("car_id").alias("r_car_id"), "ts_ms", "speed"))
    pairs = joins.band_join(readings, pickups, "r_car_id", "car_id", "ts_ms", "pickup_ms", 60_000)
    speeds = pairs.groupBy("trip_id").agg(F.avg("speed").alias("trip_speed"))
    timed = t.join(speeds.hint("merge"), "trip_id")
    cells = cell_paths(timed, True, keep=["trip_speed"]).select("trip_speed", geo.cells_of("cells").alias("cell"))
    return (cells.groupBy("cell").agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_speed").alias("avg_speed")))


def trip_starts(spark: SparkSession, root: str) -> DataFrame:
    """The start of every distinct trip that begins inside New York: trip_id, pickup_ts, lon and lat."""
    started = trips(spark, root).where(geo.inside("lon1", "lat1"))
    return started.select("trip_id", "pickup_ts", F.col("lon1").alias("lon"), F.col("lat1").alias("lat")).dropDuplicates(["trip_id"])


def busy_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zones of touching grid cells that each have at least twice the average number of trip starts."""
    counted = trip_starts(spark, root).groupBy(geo.cell("lon", "lat").alias("cell")).agg(F.count("*").alias("n"))
    least = counted.select(F.expr("(2 * sum(n) + count(*) - 1) div count(*)").alias("least")).scalar()
    busy = counted.withColumn("least", least).where("n >= least")
    return nearest.joined_zones(busy).groupBy("zone").agg(
        F.count("*").alias("cells"), F.sum("n").alias("pickups"), F.min_by("cell", F.struct(-F.col("n"), "cell")).alias("top_cell"))


def nearest_car_at_pickup(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    """For every trip that starts in New York, the car nearest to the start by the latest fixes before it."""
    starts = trip_starts(spark, root)
    fixes = positions(spark, root).where(F.col("car_id").isNotNull() & geo.inside("lon", "lat"))
    places = starts.select(F.col("trip_id").alias("id"), F.unix_micros("pickup_ts").alias("at_us"), "lon", "lat")
    found = nearest.nearest_fix(places, fixes, 60_000 * minutes)
    return starts.join(found, F.col("trip_id") == F.col("id"), "left").select(
        "trip_id", F.col("car_id").alias("near_car_id"), "point_id", "distance_km")
