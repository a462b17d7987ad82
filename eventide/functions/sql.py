"""SQL registration of the geo functions, as SQL functions that Spark inlines (no Python)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from eventide.functions.geo import NYC, Grid


def register_geo_functions(spark: SparkSession, grid: Grid = NYC) -> None:
    """Registers ``is_in_nyc(lon FLOAT, lat FLOAT) RETURNS BOOLEAN`` for this session.

    The body is the inclusive box test on the exactly widened coordinates, false for null and NaN.
    """
    body = (f"lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) "
            f"AND CAST(lon AS DOUBLE) >= CAST({grid.west!r} AS DOUBLE) "
            f"AND CAST(lon AS DOUBLE) <= CAST({grid.east!r} AS DOUBLE) "
            f"AND CAST(lat AS DOUBLE) >= CAST({grid.south!r} AS DOUBLE) "
            f"AND CAST(lat AS DOUBLE) <= CAST({grid.north!r} AS DOUBLE)")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION is_in_nyc(lon FLOAT, lat FLOAT) "
              f"RETURNS BOOLEAN RETURN {body}")
