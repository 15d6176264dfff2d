"""Coordinates and polygons. A polygon is an array of closed rings of (``x``, ``y``) points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches e.g. 31° 12' 7.5"S. West is 'W' or 'O' (oeste), and east is 'E' or 'L' (leste).
_DMS_PATTERN = r"""([0-9]+)°\s*([0-9]+)'\s*([0-9]+(?:\.[0-9]+)?)"\s*([{letters}])"""
_NEGATIVE_HEMISPHERES = ("S", "W", "O")


def parse_coordinate(column: str) -> Column:
    """Parse degrees, minutes and seconds to a point in decimal degrees. A missing axis is null."""

    def parse_axis(hemisphere_letters: str) -> Column:
        pattern = _DMS_PATTERN.format(letters=hemisphere_letters)
        *parts, hemisphere = (
            F.regexp_extract(column, pattern, group) for group in (1, 2, 3, 4)
        )
        degrees = sum(part.try_cast("double") / 60**i for i, part in enumerate(parts))
        return F.when(hemisphere.isin(*_NEGATIVE_HEMISPHERES), -degrees).otherwise(
            degrees
        )

    return F.struct(parse_axis("EWLO").alias("x"), parse_axis("NS").alias("y"))


def contains_point(rings: str, point: str) -> Column:
    """Test whether a point is inside a polygon using ray casting (even-odd rule)."""
    # Spark can miss a column referenced only inside a lambda and push the predicate below its join.
    pair = f"array(struct({rings} AS rings, {point} AS point))"
    x, y = "pair.point.x", "pair.point.y"
    is_left = f"{x} < a.x + ({y} - a.y) / (b.y - a.y) * (b.x - a.x)"
    crosses_edge = f"if((a.y > {y}) <> (b.y > {y}), {is_left}, false)"
    crossing_flags = (
        f"zip_with(ring, slice(ring, 2, size(ring)), (a, b) -> {crosses_edge})"
    )
    crossings = (
        f"array_remove(flatten(transform(pair.rings, ring -> {crossing_flags})), false)"
    )
    return F.expr(f"exists({pair}, pair -> size({crossings}) % 2 = 1)")


def polygon_to_wkt(rings: str) -> Column:
    """Format a polygon's rings as a well-known text (WKT) ``MULTILINESTRING``."""
    points = "array_join(transform(ring, point -> point.x || ' ' || point.y), ', ')"
    lines = f"array_join(transform({rings}, ring -> '(' || {points} || ')'), ', ')"
    return F.expr(f"'MULTILINESTRING (' || {lines} || ')'")
