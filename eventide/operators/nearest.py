"""The nearest car to each of many places and times, and busy grid cells joined into zones."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.session import run_dir, ship_package

SLOT_MS = 30_000
SQUARES = (4, 16, 64)  # widths in grid cells of the squares searched, before the whole grid


def latest_spells(fixes: DataFrame, span_ms: int) -> DataFrame:
    """When each fix ``(car_id, point_id, ts_ms, ...)`` is its car's latest: from ``ts_ms`` until before ``end_us``.

    A spell ends with the car's next fix, or after ``span_ms``. Of equal times the largest id is the
    latest. Fixes are compared within stretches of ``span_ms``; the fix after a stretch's last one is
    the first of the next stretch, if that matters at all. So a busy car is many groups.
    """
    parts = fixes.dropDuplicates(["point_id"]).withColumn("part", F.floor(F.col("ts_ms") / span_ms))
    first = parts.groupBy(F.col("car_id").alias("next_car"), (F.col("part") - 1).alias("next_part")).agg(F.min("ts_ms").alias("after_ms"))
    inner = F.lead("ts_ms").over(Window.partitionBy("car_id", "part").orderBy("ts_ms", "point_id"))
    both = parts.withColumn("next_ms", inner).join(
        first, (F.col("car_id") == F.col("next_car")) & (F.col("part") == F.col("next_part")), "left")
    end = F.least((F.col("ts_ms") + span_ms) * 1000 + 1, F.coalesce("next_ms", "after_ms") * 1000)
    return both.withColumn("end_us", end).where("end_us > 1000 * ts_ms").select(*fixes.columns, "end_us")


def nearest_fix(places: DataFrame, fixes: DataFrame, span_ms: int, grid: geo.Grid = geo.NYC) -> DataFrame:
    """For each place ``(id, at_us, lon, lat)`` the nearest car's id, fix and distance in kilometres.

    A car stands where its latest fix of the ``span_ms`` before puts it. Cars are searched in the place's
    square of the grid and the eight around it. If the nearest one found is closer than a square's width,
    none outside can be nearer; otherwise the search goes on in larger squares. So only places far from
    any car are compared with cars far away. Places without a car have no row. Equal distances go to the
    smallest ``car_id``. All points must lie inside the grid.
    """
    folder = run_dir(places.sparkSession, "nearest")
    spells = latest_spells(fixes, span_ms).select(
        "car_id", "point_id", (F.col("ts_ms") * 1000).alias("from_us"), "end_us", F.col("lon").alias("car_lon"), F.col("lat").alias("car_lat"),
        F.explode(F.sequence(F.floor(F.col("ts_ms") / SLOT_MS), F.floor((F.col("end_us") - 1) / (1000 * SLOT_MS)))).alias("slot"))
    left = places.withColumn("place_slot", F.floor(F.col("at_us") / (1000 * SLOT_MS)))
    found = None
    for turn, width in enumerate((*SQUARES, max(grid.columns, grid.rows) + 1)):
        last = turn == len(SQUARES)
        square = lambda cell: F.floor(cell / width)
        near = F.sequence(F.lit(-1), F.lit(1))
        cars = spells.withColumn("car_x", square(geo.cell_x("car_lon", grid))).withColumn("car_y", square(geo.cell_y("car_lat", grid)))
        around = (left.withColumn("dx", F.explode(near)).withColumn("dy", F.explode(near))
                  .withColumn("x", square(geo.cell_x("lon", grid)) + F.col("dx")).withColumn("y", square(geo.cell_y("lat", grid)) + F.col("dy")))
        pairs = around.join(cars, (F.col("place_slot") == F.col("slot")) & (F.col("x") == F.col("car_x")) & (F.col("y") == F.col("car_y"))
                            & (F.col("at_us") >= F.col("from_us")) & (F.col("at_us") < F.col("end_us")))
        distance = geo.distance_km("car_lon", "car_lat", "lon", "lat", True)
        best = pairs.groupBy("id", "lat").agg(F.min(F.struct(distance.alias("distance_km"), "car_id", "point_id")).alias("best"))
        # Slightly less than the width of a square in kilometres, since coordinates are rounded.
        reach = 0.999 * 110.25 * width * F.least(F.lit(grid.lat_step), F.lit(grid.lon_step) * F.cos(F.radians(F.col("lat").cast("double"))))
        sure = best.where(F.lit(last) | (F.col("best.distance_km") < reach)).select("id", "best.*")
        sure.write.parquet(f"{folder}/found-{turn}")
        sure = places.sparkSession.read.schema(sure.schema).parquet(f"{folder}/found-{turn}")
        found = sure if found is None else found.unionByName(sure)
        left = left.join(sure.select(F.col("id").alias("done")), F.col("id") == F.col("done"), "left_anti")
    return found


def _zones(columns: int):
    def join(cells: pd.DataFrame) -> pd.DataFrame:
        parent = {cell: cell for cell in sorted(cells["cell"].tolist())}

        def top(cell: int) -> int:
            while parent[cell] != cell:
                parent[cell] = cell = parent[parent[cell]]
            return cell

        for cell in parent:
            x = cell % columns
            # The touching cells before this one, without those across the grid's edge.
            for other in [cell - 1] * (x > 0) + [cell - columns - 1] * (x > 0) + [cell - columns] + [cell - columns + 1] * (x < columns - 1):
                if other in parent:
                    low, high = sorted((top(cell), top(other)))
                    parent[high] = low
        return cells[["cell", "n"]].assign(zone=[top(cell) for cell in cells["cell"]])
    return join


def joined_zones(busy: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """The cells ``(cell int, n long)`` with ``zone``, the smallest cell that touching cells lead to.

    Diagonal neighbours touch. There are at most as many cells as the grid has, 100,250 for New York
    however many rows were counted, so one task joins them.
    """
    ship_package(busy.sparkSession)
    return busy.select("cell", "n", F.lit("all").alias("grid")).groupBy("grid").applyInPandas(_zones(grid.columns), "cell int, n long, zone int")
