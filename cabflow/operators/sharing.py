"""Rides that could have shared a cab: a set-similarity join over route cells.

The city is cut into tiles of 8 by 8 cells, so a route's cells in a tile are the
bits of one number.  Rides meet in the tiles and time slots that both pass, and a
pair counts in the tile of its first common cell alone.  All tiles of a route laid
on one another show most pairs that can't have enough in common; for the others
the common cells are counted.  Pairs are settled where they meet: only rides are
shuffled, a few short rows for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.functions.geo import CITY, Grid
from cabflow.operators.rides import cleanse, latest_starts
from cabflow.session import run_dir, ship_package
from cabflow.sources.sinks import materialize

MINUTE = 60_000_000         # microseconds
SLOT = 3                    # width of a time slot, in times that rides may start apart


def shareable_rides(spark: SparkSession, rides: DataFrame, minutes: int = 10, grid: Grid = CITY) -> DataFrame:
    """Pairs of rides that start at most ``minutes`` apart, head the same way and
    have at least half of the shorter route's cells in common: ``ride_a`` (the
    smaller), ``ride_b``, ``shared_cells`` and ``share`` of the shorter route.

    Each ride is its latest START within the box, on its straight line.
    """
    ship_package(spark)  # routes are laid out in Python workers
    span = minutes * MINUTE
    starts = latest_starts(cleanse(rides, grid), ["event_time", "start_lon", "start_lat", "end_lon", "end_lat"])
    ends = [geo.grid_x("start_lon", grid), geo.grid_y("start_lat", grid), geo.grid_x("end_lon", grid), geo.grid_y("end_lat", grid)]
    line = ends[0]
    for i, place in enumerate(ends[1:], 1):
        line = line.bitwiseOR(F.shiftleft(place, 16 * i))
    trips = starts.select("ride_id", F.unix_micros("event_time").alias("t"), line.alias("line")).where("ride_id IS NOT NULL AND t IS NOT NULL")
    trips = materialize(spark, trips, f"{run_dir(spark, 'shareable-rides')}/trips")

    passing = trips.mapInPandas(_tiles_passed, "ride_id long, t long, line long, tile int, cells long, folded long, length int")
    slots = [F.floor((F.col("t") - back) / (SLOT * span)) for back in (0, span)]
    dealt = passing.withColumn("slot", F.explode(F.array_distinct(F.array(*slots))))
    # Both sides are the same rows, which are shuffled once. A pair counts in the slot in which the first of both starts.
    later, earlier = dealt.alias("p"), dealt.alias("q")
    once = F.floor(F.least("p.t", "q.t") / (SLOT * span)) == F.col("p.slot")
    in_turn = (F.col("p.t") - F.col("q.t")).between(0, span) & ((F.col("q.t") < F.col("p.t")) | (F.col("q.ride_id") < F.col("p.ride_id")))
    meet = F.col("p.cells").bitwiseAND(F.col("q.cells")) != 0
    same_way = _way("p", 0) * _way("q", 0) + _way("p", 1) * _way("q", 1) > 0
    alike = F.when(F.col("p.length") <= F.col("q.length"), _may_share_half("p", "q")).otherwise(_may_share_half("q", "p"))
    met = later.join(earlier, [F.col("p.slot") == F.col("q.slot"), F.col("p.tile") == F.col("q.tile"), meet, in_turn, same_way, alike, once])
    both = met.select(F.least("p.ride_id", "q.ride_id").alias("ride_a"), F.greatest("p.ride_id", "q.ride_id").alias("ride_b"),
                      F.pandas_udf(_shared_cells, "int")("p.line", "q.line", "p.tile").alias("shared_cells"),
                      F.least("p.length", "q.length").alias("length"))
    return both.where(2 * F.col("shared_cells") >= F.col("length")).select(
        "ride_a", "ride_b", "shared_cells", (F.col("shared_cells") / F.col("length")).alias("share"))


def _way(side: str, axis: int) -> Column:
    """How far a ride goes in columns (0) or rows (1)."""
    start, end = (F.shiftright(f"{side}.line", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in (axis, axis + 2))
    return end - start


def _may_share_half(short: str, long: str) -> Column:
    """Every bit that only the shorter route has stands for a cell not in common."""
    apart = F.bit_count(F.col(f"{short}.folded").bitwiseAND(F.bitwise_not(f"{long}.folded")))
    return 2 * apart <= F.col(f"{short}.length")


def _ends(line: np.ndarray) -> tuple[np.ndarray, ...]:
    """Column and row of a route's west end, then of its east end."""
    x1, y1, x2, y2 = (line >> 16 * i & 0xFFFF for i in range(4))
    west = x1 <= x2
    return np.where(west, x1, x2), np.where(west, y1, y2), np.where(west, x2, x1), np.where(west, y2, y1)


def _each(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers 0, 1, ... up to each size, and whose they are."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]


def _rows_in_column(ends: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last grid row of a route in column ``x``; see ``geo.route_cells_corrected``."""
    sx, sy, ex, ey = ends
    i, dx, dy = x - sx, ex - sx, np.abs(ey - sy)
    m = dy / (dx + 1e-8)
    low = np.where(i == 0, 0, np.ceil((i - 0.5) * m - 0.45)).astype(np.int64)
    high = np.where(i == dx, dy, np.maximum(low, np.floor((i + 0.5) * m - 0.55).astype(np.int64) + 1))
    down = ey >= sy
    return np.where(down, sy + low, sy - high), np.where(down, sy + high, sy - low)


def _tile(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x >> 3) + (y >> 3 << 13)


def _tiles_passed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each ride once per tile it passes, with its ``cells`` there, those of all
    tiles ``folded`` into one, and the number of cells on its route."""
    for trips in batches:
        ends = _ends(trips["line"].to_numpy(np.int64))
        ride, i = _each(ends[2] - ends[0] + 1)
        x = ends[0][ride] + i
        first, last = _rows_in_column(tuple(e[ride] for e in ends), x)
        column, k = _each(last - first + 1)
        ride, x, y = ride[column], x[column], first[column] + k
        bit = np.left_shift(np.uint64(1), ((x & 7) | (y & 7) << 3).astype(np.uint64))
        folded, length = np.zeros(len(trips), np.uint64), np.bincount(ride, minlength=len(trips))
        np.bitwise_or.at(folded, ride, bit)
        passed, place = np.unique(ride << 32 | _tile(x, y), return_inverse=True)
        cells, ride = np.zeros(len(passed), np.uint64), passed >> 32
        np.bitwise_or.at(cells, place, bit)
        yield trips.iloc[ride].assign(tile=passed & 0xFFFFFFFF, cells=cells.view(np.int64), folded=folded.view(np.int64)[ride],
                                      length=length[ride])


def _shared_cells(one: pd.Series, other: pd.Series, tile: pd.Series) -> pd.Series:
    """The number of cells on both routes if the first of them is in ``tile``, else 0."""
    a, b = _ends(one.to_numpy(np.int64)), _ends(other.to_numpy(np.int64))
    west = np.maximum(a[0], b[0])
    pair, i = _each(np.maximum(np.minimum(a[2], b[2]) - west + 1, 0))
    x = west[pair] + i
    (a_first, a_last), (b_first, b_last) = (_rows_in_column(tuple(e[pair] for e in ends), x) for ends in (a, b))
    first = np.maximum(a_first, b_first)
    common = np.maximum(np.minimum(a_last, b_last) - first + 1, 0)
    shared = np.bincount(pair, common, len(one)).astype(np.int64)
    found, at = np.unique(pair[common > 0], return_index=True)
    here = np.zeros(len(one), bool)
    here[found] = _tile(x[common > 0][at], first[common > 0][at]) == tile.to_numpy(np.int64)[found]
    return pd.Series(np.where(here, shared, 0))
