"""New York grid expressions: geofence, cells, cell centres, straight paths, distance and heading.

All are native column expressions, so they run inside whole-stage code generation (the path walk
is a higher-order ``aggregate``) on tables and streams alike. Coordinates arrive as 32-bit floats
and every constant is a double, so each coordinate is widened from float to double exactly before
it meets a constant; differences of two coordinates are taken in float first where the formulas
say so.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A lon/lat box cut into ``columns`` x ``rows`` cells, numbered row by row from the north-west.

    The default is New York: 250 x 400 cells of 0.0014 degrees of longitude by 0.00125 of latitude.
    """
    west: float = -74.05
    east: float = -73.7
    south: float = 40.5
    north: float = 41.0
    lon_step: float = 0.0014
    lat_step: float = 0.00125
    columns: int = 250
    rows: int = 400


NYC = Grid()
# A step of the walk holds some 50 bytes per cell and trip, so this bounds a worker's memory.
_WALKED_AT_ONCE = 1_000


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _d(c: str | Column) -> Column:
    return _c(c).cast("double")


def usable(*coords: str | Column) -> Column:
    """True when every coordinate is present and not NaN."""
    cond = F.lit(True)
    for c in coords:
        cond = cond & _c(c).isNotNull() & ~F.isnan(_c(c))
    return cond


def inside(lon: str | Column, lat: str | Column, grid: Grid = NYC) -> Column:
    """Inclusive box test on the exactly widened coordinates; null and NaN are outside.

    As floats, the values nearest -74.05 and -73.7 fall just outside the box, while 40.5 and 41.0
    are inside.
    """
    lo, la = _d(lon), _d(lat)
    return (usable(lon, lat) & (lo >= F.lit(grid.west)) & (lo <= F.lit(grid.east))
            & (la >= F.lit(grid.south)) & (la <= F.lit(grid.north)))


def cell_x(lon: str | Column, grid: Grid = NYC) -> Column:
    """Grid column of a longitude: ``floor((|west| - |lon|) / lon_step)``."""
    return F.floor((F.lit(abs(grid.west)) - F.abs(_d(lon))) / F.lit(grid.lon_step)).cast("int")


def cell_y(lat: str | Column, grid: Grid = NYC) -> Column:
    """Grid row of a latitude: ``floor((north - lat) / lat_step)``; latitude ``south`` gives ``rows``."""
    return F.floor((F.lit(grid.north) - _d(lat)) / F.lit(grid.lat_step)).cast("int")


def cell(lon: str | Column, lat: str | Column, grid: Grid = NYC) -> Column:
    """Cell id ``x + columns * y``. No bounds check: apply ``inside`` first."""
    return cell_x(lon, grid) + F.lit(grid.columns) * cell_y(lat, grid)


def center_lon(cell_id: str | Column, grid: Grid = NYC) -> Column:
    """Longitude of a cell's centre, computed in double and narrowed to float."""
    x = _c(cell_id) % F.lit(grid.columns)
    return (-(F.lit(abs(grid.west)) - x * F.lit(grid.lon_step) - F.lit(grid.lon_step / 2))).cast("float")


def center_lat(cell_id: str | Column, grid: Grid = NYC) -> Column:
    """Latitude of a cell's centre, computed in double and narrowed to float."""
    y = F.floor(_c(cell_id) / F.lit(grid.columns)).cast("int")
    return (F.lit(grid.north) - y * F.lit(grid.lat_step) - F.lit(grid.lat_step / 2)).cast("float")


def distance_km(lon1, lat1, lon2, lat2, corrected: bool = False) -> Column:
    """Planar distance ``110.25 * sqrt(a^2 + b^2)``, ``a = lat1 - lat2``, ``b = (lon1 - lon2) * cos(lat2)``.

    The differences are taken in float. The original formula hands degrees to the cosine as if
    they were radians, which overstates east-west distance by about 31% around New York;
    ``corrected=True`` converts to radians first. Null when any coordinate is null or NaN.
    """
    a = (_c(lat1) - _c(lat2)).cast("double")
    d = (_c(lon1) - _c(lon2)).cast("double")
    phi = F.radians(_d(lat2)) if corrected else _d(lat2)
    b = d * F.cos(phi)
    return F.when(usable(lon1, lat1, lon2, lat2), F.lit(110.25) * F.sqrt(a * a + b * b))


def _is_negative_zero(c: Column) -> Column:
    return (c == 0) & c.cast("string").startswith("-")


def signed_atan2(y: Column, x: Column) -> Column:
    """``atan2`` honouring signed zeros as IEEE 754 does (``atan2(0.0, -0.0)`` is pi).

    Spark's ``atan2`` folds -0.0 into 0.0, which only matters when ``y`` is zero.
    """
    x_negative = (x < 0) | _is_negative_zero(x)
    at_zero = F.when(x_negative, F.when(_is_negative_zero(y), F.lit(-math.pi)).otherwise(F.lit(math.pi)))
    return F.when(y == 0, F.coalesce(at_zero, F.lit(0.0))).otherwise(F.atan2(y, x))


def heading(lon1, lat1, lon2, lat2) -> Column:
    """Direction in whole degrees as first defined: ``trunc(degrees(atan2(a, b))) + 179``.

    ``a = lat2 - lat1`` and ``d = lon2 - lon1`` in float, ``b = d * cos(lat1)`` with the degrees
    taken as radians. Around New York this gives east 359, south 89, west 179 and north 269; a
    zero-length trip gives 359. Null when any coordinate is null or NaN.
    """
    a = (_c(lat2) - _c(lat1)).cast("double")
    b = (_c(lon2) - _c(lon1)).cast("double") * F.cos(_d(lat1))
    deg = F.degrees(signed_atan2(a, b))
    return F.when(usable(lon1, lat1, lon2, lat2), deg.cast("int") + F.lit(179))


def heading_corrected(lon1, lat1, lon2, lat2) -> Column:
    """Direction in whole degrees with east 0, south 90, west 180, north 270; zero length gives 0."""
    a = (_c(lat2) - _c(lat1)).cast("double")
    b = (_c(lon2) - _c(lon1)).cast("double") * F.cos(F.radians(_d(lat1)))
    deg = F.floor(-F.degrees(F.atan2(a, b)))
    return F.when(usable(lon1, lat1, lon2, lat2), F.pmod(deg, F.lit(360)).cast("int"))


def path_cells_expr(lon1, lat1, lon2, lat2, corrected: bool = False, grid: Grid = NYC) -> Column:
    """The cells a straight trip crosses, as ``array<int>``, walking from its western end.

    The walk starts at the end with the smaller column (the start if equal), with slope
    ``m = dy / (dx + 1e-8)``. While the column is short of the end's or the row differs, it
    compares ``t = (x - xS + 0.5) * m + yS -/+ 0.5`` with the current row and moves one column, one
    row, or diagonally when ``t`` is within 0.05 of the row. Going north-east, the original rule
    follows a diagonal with one more move against the new row (a missing ``else``), which skips a
    cell; ``corrected=True`` makes the diagonal a single move. Both walks end within ``dx + dy``
    moves, so a bounded ``aggregate`` over ``sequence`` runs them without Python.

    This form is a pure column expression, but Spark interprets the lambda and copies the array on
    every step; ``path_cells`` gives the same lists much faster.
    """
    x1, y1, x2, y2 = cell_x(lon1, grid), cell_y(lat1, grid), cell_x(lon2, grid), cell_y(lat2, grid)
    swap = x1 > x2
    xs, ys = F.when(swap, x2).otherwise(x1), F.when(swap, y2).otherwise(y1)
    xe, ye = F.when(swap, x1).otherwise(x2), F.when(swap, y1).otherwise(y2)
    m = (ye - ys).cast("double") / ((xe - xs).cast("double") + F.lit(1e-8))
    moves = (xe - xs) + F.abs(ye - ys) + 2
    cols = F.lit(grid.columns)
    init = F.struct(xs.alias("x"), ys.alias("y"), F.array(xs + cols * ys).alias("cells"))

    def step(acc, _i):
        x, y = acc["x"], acc["y"]
        base = (x - xs).cast("double") + F.lit(0.5)
        t_up = base * m + ys - F.lit(0.5)
        t_dn = base * m + ys + F.lit(0.5)
        diag_up = (t_up > y - F.lit(0.05)) & (t_up < y + F.lit(0.05))
        diag_dn = (t_dn > y - F.lit(0.05)) & (t_dn < y + F.lit(0.05))
        up_x = F.when(diag_up | (t_up < y), x + 1).otherwise(x)
        up_y = F.when(diag_up, y + 1).when(t_up < y, y).otherwise(y + 1)
        if corrected:
            dn_x = F.when(diag_dn | (t_dn > y), x + 1).otherwise(x)
            dn_y = F.when(diag_dn, y - 1).when(t_dn > y, y).otherwise(y - 1)
        else:
            y_after = F.when(diag_dn, y - 1).otherwise(y)
            x_after = F.when(diag_dn, x + 1).otherwise(x)
            dn_x = F.when(t_dn > y_after, x_after + 1).otherwise(x_after)
            dn_y = F.when(t_dn > y_after, y_after).otherwise(y_after - 1)
        nx = F.when(m > 0, up_x).otherwise(dn_x)
        ny = F.when(m > 0, up_y).otherwise(dn_y)
        going = (x < xe) | (y != ye)
        moved = F.struct(nx.alias("x"), ny.alias("y"), F.array_append(acc["cells"], nx + cols * ny).alias("cells"))
        return F.when(going, moved).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), moves), init, step, lambda acc: acc["cells"])


def walk_cells(x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray, corrected: bool,
               columns: int = 250) -> list[np.ndarray]:
    """The stepping rule of ``path_cells_expr`` for many trips at once, in numpy.

    All trips take their k-th move together; a trip drops out once it has reached its end, so the
    loop runs as many times as the longest path and each pass is one vector operation.
    """
    n = len(x1)
    swap = x1 > x2
    xs, ys = np.where(swap, x2, x1).astype(np.int64), np.where(swap, y2, y1).astype(np.int64)
    xe, ye = np.where(swap, x1, x2).astype(np.int64), np.where(swap, y1, y2).astype(np.int64)
    m = (ye - ys).astype(np.float64) / ((xe - xs).astype(np.float64) + 1e-8)
    x, y = xs.copy(), ys.copy()
    trips, steps, cells = [np.arange(n)], [np.zeros(n, np.int64)], [xs + columns * ys]
    limit = int(((xe - xs) + np.abs(ye - ys)).max(initial=0)) + 2
    step = 0
    active = np.flatnonzero((x < xe) | (y != ye))
    while len(active) and step < limit:
        step += 1
        xa, ya, ma, ysa = x[active], y[active], m[active], ys[active].astype(np.float64)
        base = (xa - xs[active]).astype(np.float64) + 0.5
        t_up = base * ma + ysa - 0.5
        t_dn = base * ma + ysa + 0.5
        diag_up = (t_up > ya - 0.05) & (t_up < ya + 0.05)
        diag_dn = (t_dn > ya - 0.05) & (t_dn < ya + 0.05)
        up_x = np.where(diag_up | (t_up < ya), xa + 1, xa)
        up_y = np.where(diag_up, ya + 1, np.where(t_up < ya, ya, ya + 1))
        if corrected:
            dn_x = np.where(diag_dn | (t_dn > ya), xa + 1, xa)
            dn_y = np.where(diag_dn, ya - 1, np.where(t_dn > ya, ya, ya - 1))
        else:
            y_after = np.where(diag_dn, ya - 1, ya)
            x_after = np.where(diag_dn, xa + 1, xa)
            dn_x = np.where(t_dn > y_after, x_after + 1, x_after)
            dn_y = np.where(t_dn > y_after, y_after, y_after - 1)
        nx = np.where(ma > 0, up_x, dn_x)
        ny = np.where(ma > 0, up_y, dn_y)
        x[active], y[active] = nx, ny
        trips.append(active)
        steps.append(np.full(len(active), step, np.int64))
        cells.append(nx + columns * ny)
        still = (nx < xe[active]) | (ny != ye[active])
        active = active[still]
    trip_ix = np.concatenate(trips)
    order = np.lexsort((np.concatenate(steps), trip_ix))
    flat = np.concatenate(cells)[order].astype(np.int32)
    counts = np.bincount(trip_ix, minlength=n)
    return np.split(flat, np.cumsum(counts)[:-1]) if n else []


def _walk_series(corrected: bool, columns: int):
    def run(x1: pd.Series, y1: pd.Series, x2: pd.Series, y2: pd.Series) -> pd.Series:
        known = np.flatnonzero(x1.notna() & y1.notna() & x2.notna() & y2.notna())
        out = np.full(len(x1), None, dtype=object)
        for at in range(0, len(known), _WALKED_AT_ONCE):
            part = known[at:at + _WALKED_AT_ONCE]
            for i, cells in zip(part, walk_cells(*[c.iloc[part].to_numpy(np.int64) for c in (x1, y1, x2, y2)], corrected, columns)):
                out[i] = cells
        return pd.Series(out)
    return run


def cells_of(paths: str | Column) -> Column:
    """A row per cell of every path. Rows without a path give a null cell.

    Unlike ``explode``, this adds no filter on empty paths, for which Spark would walk every path twice.
    """
    return F.explode_outer(paths)


def path_cells(lon1, lat1, lon2, lat2, corrected: bool = False, grid: Grid = NYC) -> Column:
    """The cells a straight trip crosses, as ``array<int>`` (same lists as ``path_cells_expr``).

    Cells of both ends are computed by Spark; the walk runs as a vectorized pandas UDF over
    Arrow batches, stepping every trip of a batch at once.
    """
    walk = F.pandas_udf(_walk_series(corrected, grid.columns), "array<int>")
    return walk(cell_x(lon1, grid), cell_y(lat1, grid), cell_x(lon2, grid), cell_y(lat2, grid))
