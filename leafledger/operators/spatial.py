"""Point-in-polygon spatial join using a multi-level grid index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import with_expressions
from leafledger.functions.geometry import contains_point
from leafledger.operators.joins import tiled_join
from leafledger.runtime import materialize

# Cells are 2**level degrees wide, from about a metre up to the whole globe.
_FINEST_LEVEL = -17
_COARSEST_LEVEL = 9


def points_in_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each row with a ``point`` to the polygon rows whose ``rings`` contain it.

    Each polygon is indexed at the finest grid level whose cells are at least as large as its
    bounding box, so it overlaps at most four cells. Each point probes one cell per level in use,
    and the points of a skewed cell are spread across several tasks. Coordinates are in degrees, so
    a polygon wider than the globe matches nothing.
    """
    bounds = {
        f"_{bound}_{axis}": f"array_{bound}(flatten(rings).{axis})"
        for axis in "xy"
        for bound in ("min", "max")
    }
    extent = "greatest(_max_x - _min_x, _max_y - _min_y)"
    level = f"int(least(greatest(ceil(log2({extent})), {_FINEST_LEVEL}), {_COARSEST_LEVEL}))"
    indexed = with_expressions(with_expressions(polygons, **bounds), _level=level)
    indexed = indexed.filter(f"{extent} <= pow(2, {_COARSEST_LEVEL})")
    indexed = materialize(indexed, "polygons")
    levels = indexed.agg(F.collect_set("_level")).first()[0]
    probes = points.withColumn("_level", F.explode(F.lit(levels).cast("array<int>")))
    for axis in "xy":
        min_cell, max_cell, point_cell = (
            f"floor({value} / pow(2, _level))"
            for value in (f"_min_{axis}", f"_max_{axis}", f"point.{axis}")
        )
        indexed = with_expressions(
            indexed, **{f"_cell_{axis}": f"explode(sequence({min_cell}, {max_cell}))"}
        )
        probes = with_expressions(probes, **{f"_cell_{axis}": point_cell})
    join_keys = ["_level", "_cell_x", "_cell_y"]
    candidates = tiled_join(probes, indexed, join_keys)
    return candidates.filter(contains_point("rings", "point")).drop(*join_keys, *bounds)
