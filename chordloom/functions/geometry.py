"""Angles and page coordinates of a chord diagram. Angle 0 is at the top and angles increase clockwise."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, cos, lit, pmod, sin, try_divide

# Standard chart layout: the padding after each node in radians, the radius and centre of the chord
# circle in pixels, and the prefix of a chord's element id.
NODE_PADDING = 0.15
CHORD_RADIUS = 208.0
PAGE_CENTRE = (350.0, 415.0)
CHORD_KEY_PREFIX = "linkGrad"

# Total padding of a standard six-node chart. A diagram of any size divides it among its nodes.
TOTAL_PADDING = 0.9

_ANGLE_TOLERANCE = 1e-9


def padding_fits(n: Column, padding: Column) -> Column:
    """Check that the total padding of ``n`` nodes is non-negative and less than a full circle."""
    return (n * padding >= 0) & (n * padding < math.tau)


def radians_per_unit(n: Column, padding: Column, total_weight: Column) -> Column:
    """Return the angle spanned by one unit of weight, or null if the total weight is zero."""
    return try_divide(math.tau - n * padding, total_weight)


def subgroup_index(i: Column, j: Column, n: Column) -> Column:
    """Return the index of cell (i, j) within node i, ordered i-1, i-2, ... around the circle with i last.

    This order keeps the chords of one node from crossing each other.
    """
    return pmod(i - 1 - j, n)


def lower_half(start_angle: Column, end_angle: Column) -> Column:
    """Check whether an arc extends below the centre, where its label must be flipped."""
    return (end_angle - math.pi / 2 > _ANGLE_TOLERANCE) & (
        3 * math.pi / 2 - start_angle > _ANGLE_TOLERANCE
    )


def polar_to_cartesian(
    angle: Column, radius: float, centre: tuple[float, float]
) -> tuple[Column, Column]:
    """Return the x and y coordinates of a point on the circle, with y increasing downward."""
    return centre[0] + radius * sin(angle), centre[1] - radius * cos(angle)


def pair_key(
    first: Column, second: Column, separator: str = "-", prefix: str | None = None
) -> Column:
    """Build a string id for an ordered pair. For output only; use the two columns as join keys."""
    parts = [first.cast("string"), second.cast("string")]
    return concat_ws(separator, *([lit(prefix)] if prefix else []), *parts)
