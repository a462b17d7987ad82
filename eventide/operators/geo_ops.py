"""Geo operators on point and trip tables (or streams), built from ``eventide.functions.geo``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import geo


def geofence(points: DataFrame, lon: str = "lon", lat: str = "lat", grid: geo.Grid = geo.NYC) -> DataFrame:
    """Keeps the points inside the grid's box; the filter reaches the Parquet scan."""
    return points.where(geo.inside(lon, lat, grid))


def cell_density(points: DataFrame, lon: str = "lon", lat: str = "lat", grid: geo.Grid = geo.NYC) -> DataFrame:
    """Inside points per grid cell (``cell, points``), counted partially before the shuffle."""
    cells = geofence(points, lon, lat, grid).select(geo.cell(lon, lat, grid).alias("cell"))
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("points"))


def with_cell_centers(cells: DataFrame, cell: str = "cell", grid: geo.Grid = geo.NYC) -> DataFrame:
    """Adds ``center_lon`` and ``center_lat`` of each cell."""
    return (cells.withColumn("center_lon", geo.center_lon(cell, grid))
            .withColumn("center_lat", geo.center_lat(cell, grid)))


def path_traffic(trips: DataFrame, start: tuple[str, str] = ("lon1", "lat1"), end: tuple[str, str] = ("lon2", "lat2"),
                 grid: geo.Grid = geo.NYC, corrected: bool = False) -> DataFrame:
    """Path entries per cell over the trips with both ends inside the box (``cell, trips``)."""
    from eventide.session import ship_package

    ship_package(trips.sparkSession)
    kept = trips.where(geo.inside(*start, grid) & geo.inside(*end, grid))
    cells = kept.select(geo.cells_of(geo.path_cells(*start, *end, corrected, grid)).alias("cell"))
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("trips"))


def trip_distances(trips: DataFrame, start: tuple[str, str] = ("lon1", "lat1"),
                   end: tuple[str, str] = ("lon2", "lat2"), corrected: bool = False,
                   out: str = "distance_km") -> DataFrame:
    """Adds the planar trip length in km."""
    return trips.withColumn(out, geo.distance_km(*start, *end, corrected))


def trip_directions(trips: DataFrame, start: tuple[str, str] = ("lon1", "lat1"),
                    end: tuple[str, str] = ("lon2", "lat2"), corrected: bool = False,
                    out: str = "heading") -> DataFrame:
    """Adds the trip heading in whole degrees."""
    f = geo.heading_corrected if corrected else geo.heading
    return trips.withColumn(out, f(*start, *end))
