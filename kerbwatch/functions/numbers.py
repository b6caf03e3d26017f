"""Flags, ratios, rounding and binning, with explicit handling of nulls and zeros."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    from_json,
    lit,
    map_from_arrays,
    rint,
    try_divide,
    try_element_at,
    when,
)

# Tolerance for treating a value as on a bin edge, as a fraction of the bin width.
EDGE_TOLERANCE = 1e-10

ARRAY_TYPES = {int: "array<int>", float: "array<double>", str: "array<string>"}


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def clip(value: Column, low: int, high: int) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, value)


def round_half_even(value: Column, digits: int) -> Column:
    """Round the scaled floating-point value half to even, like NumPy. Adding zero turns -0.0 into 0.0."""
    scale = 10.0**digits
    return rint(value * scale) / scale + 0.0


def ratio(numerator: Column, denominator: Column, digits: int | None = None) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0.

    When rounding, scaling is applied before the division so that exact ties in a ratio of counts
    are preserved and round half to even.
    """
    if digits is None:
        return try_divide(numerator, denominator)
    scale = 10.0**digits
    return rint(try_divide(numerator * scale, denominator)) / scale


def percent(
    numerator: Column, denominator: Column, digits: int | None = None
) -> Column:
    """Return ``numerator / denominator`` as a percentage, or null if the denominator is 0."""
    return ratio(numerator * 100.0, denominator, digits)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal of SQL type ``data_type``, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), data_type)


def translate(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small, non-empty mapping; return null if it is missing."""
    keys, values = (
        array_literal(elements, ARRAY_TYPES[type(elements[0])])
        for elements in zip(*mapping.items())
    )
    return try_element_at(map_from_arrays(keys, values), key)


def bin_label(value: Column, edges: Sequence[int], labels: Sequence[str]) -> Column:
    """Return the label of the ``(low, high]`` bin containing the value, or null if out of range."""
    intervals = zip(edges[:-1], edges[1:], labels, strict=True)
    return coalesce(
        *(
            when((value > low) & (value <= high), label)
            for low, high, label in intervals
        )
    )


def equal_width_bin(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the value's zero-based bin index among equal-width bins from ``low`` to ``high``.

    A value on an edge belongs to the lower bin. If ``low == high``, values go to the middle bin.
    """
    position = try_divide(value - low, high - low) * n_bins
    bin_index = when(low == high, (n_bins - 1) // 2).otherwise(
        clip(ceil(position - EDGE_TOLERANCE) - 1, 0, n_bins - 1)
    )
    return when(value.isNotNull(), bin_index).cast("int")
