"""Aggregate rows with valid coordinates into sites on the search grid."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    count,
    count_if,
    floor,
    monotonically_increasing_id,
    sqrt,
)

from kerbwatch.functions.geo import EARTH_RADIUS_KM, has_valid_coordinates, unit_vector
from kerbwatch.functions.numbers import total
from kerbwatch.session import materialize

COORDINATE_COLUMNS = ("latitude", "longitude")
AXES = ("x", "y", "z")

# Distances are in cell widths, scaled so that the radius is slightly longer than a cell's diagonal.
SCALED_RADIUS = math.sqrt(3) * (1 + 1e-9)
SCALED_RADIUS_SQUARED = SCALED_RADIUS * SCALED_RADIUS

# A cell's three grid indices are packed into one 64-bit integer, which limits the minimum radius.
AXIS_BITS = 21
RADIUS_RANGE_KM = (0.011, math.pi * EARTH_RADIUS_KM)

# A cell with more sites than this is considered dense.
CELL_SITES = 128


def packed(axis_index: Callable[[str], Column], radix: int) -> Column:
    """Pack the three axis indices, each less than ``radix``, into one integer."""
    x, y, z = map(axis_index, AXES)
    return (x * radix + y) * radix + z


def grid_id(position: Callable[[str], Column]) -> Column:
    """Return the integer ID of the unit grid cell that contains a position."""
    return packed(
        lambda axis: floor(position(axis)) + 2 ** (AXIS_BITS - 1), 2**AXIS_BITS
    )


def region_of_cell(cell: Column, bits: int) -> Column:
    """Return the ID of the cubic region, 2^bits cells per side, that contains ``cell``."""
    axis_mask = (2**AXIS_BITS - 1) >> bits << bits
    return cell.bitwiseAND(sum(axis_mask << (AXIS_BITS * i) for i in range(3)))


class Sites:
    """The distinct locations in a DataFrame, materialized as ``table``.

    Each ``site`` has its coordinates, grid position (``x``, ``y``, ``z``), ``cell``, row count
    (``weight``), count of ``marked`` rows, and minimum key (``first_key``). ``is_single`` is true
    if the site has exactly one row.
    """

    def __init__(self, df: DataFrame, radius_km: float, key: Column, marked: Column):
        if not RADIUS_RANGE_KM[0] <= radius_km <= RADIUS_RANGE_KM[1]:
            raise ValueError("The radius must be between 11 metres and half the globe.")
        self._scale = SCALED_RADIUS / (2 * math.sin(radius_km / EARTH_RADIUS_KM / 2))
        coordinates = [col(name) for name in COORDINATE_COLUMNS]
        sites_df = (
            df.where(has_valid_coordinates(*coordinates))
            .groupBy(*COORDINATE_COLUMNS)
            .agg(
                count("*").alias("weight"),
                count_if(marked).alias("marked"),
                F.min(key).alias("first_key"),
                (count("*") == 1).alias("is_single"),
            )
        )
        self.table = materialize(
            self.place(sites_df).withColumn("site", monotonically_increasing_id())
        )
        self.cell_limit = CELL_SITES
        cell_counts = self.table.groupBy("cell").count()
        self.count, n_dense = cell_counts.agg(
            total("count"), count_if(cell_counts["count"] > CELL_SITES)
        ).first()
        self.has_crowds = n_dense > 0

    def place(self, points: DataFrame) -> DataFrame:
        """Add the grid position and ``cell`` columns derived from latitude and longitude."""
        position = {
            axis: value * self._scale
            for axis, value in zip(AXES, unit_vector(*map(col, COORDINATE_COLUMNS)))
        }
        return points.withColumns(position).withColumn("cell", grid_id(col))

    def kilometres(self, sq_distance: Column) -> Column:
        """Convert a squared Euclidean distance in grid units to a great-circle distance in kilometres."""
        return 2 * EARTH_RADIUS_KM * asin(sqrt(sq_distance) / (2 * self._scale))
