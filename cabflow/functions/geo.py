"""Geography as Spark column expressions.

The city is a longitude/latitude box overlaid with a grid of cells numbered
from the north-west corner.  Every function here returns a ``Column``; all
but the step-by-step route walk are built-in expressions, so they run inside
whole-stage code generation and work the same in batch and streaming plans.

Two families of measures exist.  The *established* ones reproduce the
established results bit for bit, including a cosine taken of a latitude's
degree value as if it were radians; the *corrected* ones use sound geometry.
Callers pick one explicitly.

Float inputs are widened to double before comparison or arithmetic, except
where a difference of two floats is taken in float first (as the established
results require).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Grid:
    """The city box and its cell grid.

    Box edges (degrees), cell size (degrees), cells per grid row, and the
    kilometres per degree used by the planar distance.
    """

    lon_west: float = -74.05
    lon_east: float = -73.7
    lat_south: float = 40.5
    lat_north: float = 41.0
    cell_lon: float = 0.0014
    cell_lat: float = 0.00125
    columns: int = 250
    km_per_degree: float = 110.25


CITY = Grid()

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _usable(*cols: Column) -> Column:
    """True when every coordinate is non-null and not NaN."""
    cond = None
    for c in cols:
        ok = c.isNotNull() & ~F.isnan(c)
        cond = ok if cond is None else cond & ok
    return cond


def usable_point(lon, lat) -> Column:
    """True when both coordinates are non-null and not NaN."""
    return F.coalesce(_usable(_col(lon), _col(lat)), F.lit(False))


def box_predicate(lon, lat, grid: Grid = CITY) -> Column:
    """Filter form of ``in_box``: a plain conjunction, null for null input.

    Use it in ``where``, where null already drops a row: the range tests
    reach the Parquet scan as pushed filters (Spark rewrites the widened
    comparison into an exact float range), so row groups outside the box
    are skipped.
    """
    lon_d, lat_d = _col(lon).cast("double"), _col(lat).cast("double")
    return (lon_d.between(grid.lon_west, grid.lon_east) & lat_d.between(grid.lat_south, grid.lat_north)
            & ~F.isnan(lon_d) & ~F.isnan(lat_d))


def in_box(lon, lat, grid: Grid = CITY) -> Column:
    """True when the point lies in the box, edges included.

    Floats are widened to double first, so the floats nearest the longitude
    edges fall outside.  Null and NaN coordinates give False, never null.
    """
    return F.coalesce(box_predicate(lon, lat, grid), F.lit(False))


def _java_int(c: Column) -> Column:
    """Double to int the way a JVM ``(int)`` cast does: truncate, saturate."""
    return F.least(F.greatest(c, F.lit(float(_INT_MIN))), F.lit(float(_INT_MAX))).cast("long")


def _wrap_int(c: Column) -> Column:
    """A long reduced to 32-bit two's complement, like JVM int arithmetic."""
    return (F.pmod(c + F.lit(2 ** 31), F.lit(2 ** 32)) - F.lit(2 ** 31)).cast("int")


def grid_x(lon, grid: Grid = CITY) -> Column:
    """Grid column of a longitude (no range check; eastern longitudes mirror)."""
    lon_d = _col(lon).cast("double")
    return _java_int(F.floor((F.lit(abs(grid.lon_west)) - F.abs(lon_d)) / F.lit(grid.cell_lon)))


def grid_y(lat, grid: Grid = CITY) -> Column:
    """Grid row of a latitude (no range check; latitude 40.5 gives row 400)."""
    lat_d = _col(lat).cast("double")
    return _java_int(F.floor((F.lit(grid.lat_north) - lat_d) / F.lit(grid.cell_lat)))


def cell_of(lon, lat, grid: Grid = CITY) -> Column:
    """Grid cell id ``x + columns * y`` of a point; null for null or NaN input.

    There is no range check: a point outside the box gets a negative, too
    large or aliased id, as established.  Cleanse first where that matters.
    """
    lon_c, lat_c = _col(lon), _col(lat)
    cell = _wrap_int(grid_x(lon_c, grid) + F.lit(grid.columns) * grid_y(lat_c, grid))
    return F.when(_usable(lon_c.cast("double"), lat_c.cast("double")), cell)


def curve_place(lon, lat, grid: Grid = CITY) -> Column:
    """Place of a point's cell on a curve that fills the grid (Z-order): points
    that lie together on it also lie together in the city."""
    x, y = grid_x(lon, grid), grid_y(lat, grid)
    bits = [F.shiftleft(F.shiftright(side, bit).bitwiseAND(F.lit(1)), 2 * bit + place)
            for bit in range(10) for place, side in enumerate((x, y))]
    return reduce(Column.bitwiseOR, bits)


def cell_center_lon(cell, grid: Grid = CITY) -> Column:
    """Longitude of a cell's centre, stored as float."""
    x = _col(cell) % F.lit(grid.columns)
    return (-(F.lit(abs(grid.lon_west)) - x * F.lit(grid.cell_lon) - F.lit(grid.cell_lon / 2))).cast("float")


def cell_center_lat(cell, grid: Grid = CITY) -> Column:
    """Latitude of a cell's centre, stored as float."""
    c = _col(cell)
    x = c % F.lit(grid.columns)
    y = F.floor((c - x) / F.lit(grid.columns))
    return (F.lit(grid.lat_north) - y * F.lit(grid.cell_lat) - F.lit(grid.cell_lat / 2)).cast("float")


def _planar_km(lat_diff_f: Column, lon_diff_f: Column, cos_lat: Column, grid: Grid) -> Column:
    a = lat_diff_f.cast("double")
    b = lon_diff_f.cast("double") * cos_lat
    return F.lit(grid.km_per_degree) * F.sqrt(a * a + b * b)


def distance_km(lon1, lat1, lon2, lat2, corrected: bool = False, grid: Grid = CITY) -> Column:
    """Planar distance in km from point 1 to point 2.

    Differences are taken in float, then widened.  The east-west difference
    is scaled by the cosine of ``lat2``.  With ``corrected=False`` the
    cosine takes the latitude's degree value as radians (the established
    result, 31% too long east-west in the city); ``corrected=True`` converts
    to radians first.  Null when any coordinate is null or NaN.
    """
    lon1, lat1, lon2, lat2 = (_col(c).cast("float") for c in (lon1, lat1, lon2, lat2))
    lat2_d = lat2.cast("double")
    cos_lat = F.cos(F.radians(lat2_d)) if corrected else F.cos(lat2_d)
    dist = _planar_km(lat1 - lat2, lon1 - lon2, cos_lat, grid)
    return F.when(_usable(lon1, lat1, lon2, lat2), dist)


def _negative_zero(c: Column) -> Column:
    """True for a float or double -0.0 (SQL comparison cannot tell it from 0.0)."""
    return (c == 0) & c.cast("string").startswith("-")


def heading(start_lon, start_lat, end_lon, end_lat) -> Column:
    """Established direction of travel: whole degrees plus 179.

    ``trunc(degrees(atan2(dlat, dlon * cos(start_lat)))) + 179`` with the
    cosine taking the degree value as radians, so in the city east is 359,
    south 89, west 179, north 269 and no movement 359.  ``atan2`` keeps
    IEEE signed-zero rules (Spark's built-in drops the sign of zero, so the
    zero cases are decided here).  Null when any coordinate is null or NaN.
    """
    slon, slat, elon, elat = (_col(c).cast("float") for c in (start_lon, start_lat, end_lon, end_lat))
    dlat_f = elat - slat
    dlon_f = elon - slon
    cos_lat = F.cos(slat.cast("double"))
    y = dlat_f.cast("double")
    x = dlon_f.cast("double") * cos_lat
    # Sign of a zero x is the sign of dlon_f's zero combined with cos's sign.
    x_negative = (x < 0) | ((x == 0) & (_negative_zero(dlon_f) != (cos_lat < 0)))
    angle = (
        F.when(y != 0, F.degrees(F.atan2(y, x)))
        .when(x_negative & _negative_zero(dlat_f), F.lit(-180.0))
        .when(x_negative, F.lit(180.0))
        .otherwise(F.lit(0.0))
    )
    result = (_java_int(angle) + F.lit(179)).cast("int")
    return F.when(_usable(slon, slat, elon, elat), result)


def heading_corrected(start_lon, start_lat, end_lon, end_lat) -> Column:
    """Compass-style direction of travel: east 0, south 90, west 180, north 270.

    ``-degrees(atan2(dlat, dlon * cos(radians(start_lat))))`` rounded half
    away from zero and taken modulo 360.  Null for no movement or any null
    or NaN coordinate.
    """
    slon, slat, elon, elat = (_col(c).cast("float") for c in (start_lon, start_lat, end_lon, end_lat))
    dlat = (elat - slat).cast("double")
    dlon = (elon - slon).cast("double")
    raw = -F.degrees(F.atan2(dlat, dlon * F.cos(F.radians(slat.cast("double")))))
    result = F.pmod(F.round(raw, 0), F.lit(360.0)).cast("int")
    moving = (dlat != 0) | (dlon != 0)
    return F.when(_usable(slon, slat, elon, elat) & moving, result)


def walk_ends(lon1, lat1, lon2, lat2, grid: Grid):
    """Grid ends of a route, west end first (start point on a tie)."""
    x1, y1 = grid_x(lon1, grid), grid_y(lat1, grid)
    x2, y2 = grid_x(lon2, grid), grid_y(lat2, grid)
    first = x1 <= x2
    sx = F.when(first, x1).otherwise(x2)
    sy = F.when(first, y1).otherwise(y2)
    ex = F.when(first, x2).otherwise(x1)
    ey = F.when(first, y2).otherwise(y1)
    return sx, sy, ex, ey


def route_cells_corrected(lon1, lat1, lon2, lat2, grid: Grid = CITY) -> Column:
    """Connected chain of cells on the straight line between two points.

    The chain runs west to east from the endpoint with the smaller grid
    column.  Column ``i`` (0..dx) covers rows ``lo..hi`` of the walk, with
    ``m = |dy| / (dx + 1e-8)``, ``lo = ceil((i - 0.5) m - 0.45)`` (0 for the
    first column) and ``hi = max(lo, floor((i + 0.5) m - 0.55) + 1)`` (``|dy|``
    for the last).  Returns ``array<int>`` in walk order; null for unusable
    coordinates.  Built from ``sequence``/``transform``/``flatten`` so it
    stays in the JVM.
    """
    sx, sy, ex, ey = walk_ends(lon1, lat1, lon2, lat2, grid)
    dx = ex - sx
    dy = ey - sy
    ady = F.abs(dy)
    step_y = F.signum(dy).cast("long")
    m = ady.cast("double") / (dx.cast("double") + F.lit(1e-8))
    cols = grid.columns

    def column_cells(i: Column) -> Column:
        lo = F.when(i == 0, F.lit(0)).otherwise(F.ceil((i - 0.5) * m - 0.45)).cast("long")
        hi = F.when(i == dx, ady).otherwise(
            F.greatest(lo, F.floor((i + 0.5) * m - 0.55).cast("long") + 1)).cast("long")
        return F.transform(
            F.sequence(lo, hi),
            lambda k: ((sx + i) + F.lit(cols) * (sy + step_y * k)).cast("int"))

    route = F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), dx.cast("long")), column_cells))
    return F.when(_usable(*(_col(c).cast("double") for c in (lon1, lat1, lon2, lat2))), route)


def _walk_batch(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series,
                grid: Grid = CITY) -> pd.Series:
    """Step-by-step walks for a whole Arrow batch at once (numpy, no per-row loop).

    All walks of the batch advance together, one step per iteration, until
    every walk has reached its end; each walk's visited cells are then cut
    from one preallocated matrix.
    """
    a = [np.asarray(s, dtype=np.float32).astype(np.float64) for s in (lon1, lat1, lon2, lat2)]
    ok = np.all([np.isfinite(v) for v in a], axis=0)
    out = pd.Series([None] * len(ok), dtype=object)
    if not ok.any():
        return out
    lo1, la1, lo2, la2 = (v[ok] for v in a)
    x1 = np.floor((abs(grid.lon_west) - np.abs(lo1)) / grid.cell_lon).astype(np.int64)
    y1 = np.floor((grid.lat_north - la1) / grid.cell_lat).astype(np.int64)
    x2 = np.floor((abs(grid.lon_west) - np.abs(lo2)) / grid.cell_lon).astype(np.int64)
    y2 = np.floor((grid.lat_north - la2) / grid.cell_lat).astype(np.int64)
    first = x1 <= x2
    sx, sy = np.where(first, x1, x2), np.where(first, y1, y2)
    ex, ey = np.where(first, x2, x1), np.where(first, y2, y1)
    slope = (ey - sy) / ((ex - sx) + 1e-8)
    rising = slope > 0
    cx, cy = sx.copy(), sy.copy()
    bound = int(((ex - sx) + np.abs(ey - sy)).max()) + 3
    cells = np.empty((len(sx), bound + 1), dtype=np.int64)
    cells[:, 0] = cx + grid.columns * cy
    length = np.ones(len(sx), dtype=np.int64)
    active = (cx < ex) | (cy != ey)
    for step in range(1, bound + 1):
        idx = np.nonzero(active)[0]
        if idx.size == 0:
            break
        x, y, sl = cx[idx], cy[idx], slope[idx]
        up = rising[idx]
        # Rising rows: diagonal on a near miss, else east below the line, else north.
        yy_up = (x - sx[idx] + 0.5) * sl + sy[idx] - 0.5
        near_up = (yy_up > y - 0.05) & (yy_up < y + 0.05)
        east_up = near_up | (yy_up < y)
        north_up = near_up | ~(yy_up < y)
        # Falling or level rows: a near miss moves diagonally, then the
        # second test runs against the already-moved row.
        yy_dn = (x - sx[idx] + 0.5) * sl + sy[idx] + 0.5
        near_dn = (yy_dn > y - 0.05) & (yy_dn < y + 0.05)
        y_mid = y - near_dn
        x_mid = x + near_dn
        east_dn = yy_dn > y_mid
        nx = np.where(up, x + east_up, x_mid + east_dn)
        ny = np.where(up, y + north_up, y_mid - ~east_dn)
        cx[idx], cy[idx] = nx, ny
        cells[idx, step] = nx + grid.columns * ny
        length[idx] += 1
        active[idx] = (nx < ex[idx]) | (ny != ey[idx])
    walks = [((cells[r, :length[r]] + 2 ** 31) % 2 ** 32 - 2 ** 31).astype(np.int32)
             for r in range(len(sx))]
    out.loc[np.nonzero(ok)[0]] = pd.Series(walks, index=np.nonzero(ok)[0])
    return out


def route_cells_walk(lon1, lat1, lon2, lat2, grid: Grid = CITY) -> Column:
    """Cells visited by the established step-by-step walk between two points.

    The walk starts at the endpoint with the smaller grid column and moves
    one column or one row per step, choosing by where the line through the
    cell centres passes.  For routes that climb in row number it is exact;
    for the others it reproduces the established fault: when the line passes
    within 0.05 of a row boundary it moves diagonally *and* one more column,
    so it can skip cells and end one column past its destination.

    The walk is inherently sequential, so it runs as an Arrow-batched pandas
    UDF that advances every walk of a batch together in numpy.  Returns
    ``array<int>``; null for unusable coordinates.
    """
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def walk(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        return _walk_batch(a, b, c, d, grid)

    return walk(*(_col(c).cast("float") for c in (lon1, lat1, lon2, lat2)))


def sample_point(seed: int, key_cols: list, grid: Grid = CITY):
    """A repeatable uniform point in the box for each row.

    ``u`` and ``v`` come from a 64-bit hash of the seed, the row's key
    columns and an axis tag, so they depend on the row alone and not on how
    the data are partitioned.  Returns ``(lon, lat)`` float columns with
    ``lon = east - width * u`` and ``lat = south + height * v``.
    """
    keys = [_col(c) for c in key_cols]

    def uniform(axis: str) -> Column:
        h = F.xxhash64(F.lit(int(seed)), F.lit(axis), *keys)
        # Top 53 bits of the hash as a fraction in [0, 1).
        return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))

    width = grid.lon_east - grid.lon_west
    height = grid.lat_north - grid.lat_south
    lon = (F.lit(grid.lon_east) - F.lit(width) * uniform("lon")).cast("float")
    lat = (F.lit(grid.lat_south) + F.lit(height) * uniform("lat")).cast("float")
    return lon, lat
