"""Whether points lie in a zone of any shape, as a column expression.

A zone is cut into the cells of a grid laid over it.  Cells that no side touches
lie wholly inside or outside, which settles most points by looking up one
letter.  Only in the other cells is a point tested exactly, against the sides
that pass its row of the grid.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ROWS = 64                   # the grid has as many columns
INSIDE, OUTSIDE, EDGE = "i", "o", "e"


class Zone:
    """A polygon whose sides don't cross, by its corners (longitude, latitude)
    in order, either way round.  The border belongs to it."""

    def __init__(self, corners: list[tuple[float, float]]):
        if len(corners) < 3:
            raise ValueError("a zone needs three corners or more")
        self.sides = [(*a, *b) for a, b in zip(corners, corners[1:] + corners[:1])]
        lons, lats = zip(*corners)
        self.west, self.south = min(lons), min(lats)
        self.width, self.height = (max(lons) - self.west) / ROWS, (max(lats) - self.south) / ROWS
        if not self.width or not self.height:
            raise ValueError("a zone needs an area")
        # Cells overlap a little, so rounding can't put a point into the wrong one.
        slack = 1e-6
        self.rows = []
        for y in range(ROWS):
            low, high = self.south + (y - slack) * self.height, self.south + (y + 1 + slack) * self.height
            passing = [s for s in self.sides if min(s[1], s[3]) <= high and max(s[1], s[3]) >= low]
            kinds = ""
            for x in range(ROWS):
                left, right = self.west + (x - slack) * self.width, self.west + (x + 1 + slack) * self.width
                touched = any(min(s[0], s[2]) <= right and max(s[0], s[2]) >= left
                              and _straddles(s, [(left, low), (left, high), (right, low), (right, high)]) for s in passing)
                middle = sum(_to_the_left(s, (left + right) / 2, (low + high) / 2) for s in passing) % 2
                kinds += EDGE if touched else INSIDE if middle else OUTSIDE
            self.rows.append((kinds, passing))

    def holds(self, lon: Column | str, lat: Column | str) -> Column:
        """True for points in the zone or on its border; null without a coordinate."""
        lon, lat = (F.col(c) if isinstance(c, str) else c for c in (lon, lat))
        lon, lat = lon.cast("double"), lat.cast("double")
        x, y = (F.floor((c - start) / size).cast("int") for c, start, size in ((lon, self.west, self.width), (lat, self.south, self.height)))
        near = lon.between(self.west, self.west + self.width * ROWS) & lat.between(self.south, self.south + self.height * ROWS)
        row = F.least(y, F.lit(ROWS - 1)) + 1
        kind = F.substring(F.element_at(F.split(F.lit(",".join(kinds for kinds, _ in self.rows)), ","), row),
                           F.least(x, F.lit(ROWS - 1)) + 1, F.lit(1))
        table = json.dumps([[dict(zip("abcd", side)) for side in passing] for _, passing in self.rows])
        sides = F.element_at(F.from_json(F.lit(table), "array<array<struct<a: double, b: double, c: double, d: double>>>"), row)

        def turn(s: Column) -> Column:
            return (s.c - s.a) * (lat - s.b) - (s.d - s.b) * (lon - s.a)

        border = F.exists(sides, lambda s: (turn(s) == 0) & lon.between(F.least(s.a, s.c), F.greatest(s.a, s.c))
                          & lat.between(F.least(s.b, s.d), F.greatest(s.b, s.d)))
        crossed = F.filter(sides, lambda s: ((s.b > lat) != (s.d > lat)) & ((turn(s) > 0) == (s.d > s.b)))
        return F.when(lon.isNotNull() & lat.isNotNull(), F.when(~near, False).when(kind == INSIDE, True).when(kind == OUTSIDE, False)
                      .otherwise(border | (F.size(crossed) % 2 == 1)))


def _turn(side: tuple, lon: float, lat: float) -> float:
    """Positive if the point lies to the left of the side, zero if on its line."""
    return (side[2] - side[0]) * (lat - side[1]) - (side[3] - side[1]) * (lon - side[0])


def _straddles(side: tuple, points: list[tuple[float, float]]) -> bool:
    turns = [_turn(side, *p) for p in points]
    return not (min(turns) > 0 or max(turns) < 0)


def _to_the_left(side: tuple, lon: float, lat: float) -> bool:
    """Whether a line from the point due east crosses the side."""
    return (side[1] > lat) != (side[3] > lat) and (_turn(side, lon, lat) > 0) == (side[3] > side[1])
