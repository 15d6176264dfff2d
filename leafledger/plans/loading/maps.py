"""Ingest garden maps and link sectors, plots and trees to their shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, union_by_name, with_expressions
from leafledger.functions.geometry import polygon_to_wkt, parse_coordinate
from leafledger.model.columns import POSITION_COLUMNS
from leafledger.operators.joins import lookup
from leafledger.operators.merge import earliest_per_key
from leafledger.operators.spatial import points_in_polygons
from leafledger.runtime import materialize, scratch_scope
from leafledger.sources.maps import map_name, unpack_maps
from leafledger.sources.merges import replace_groups
from leafledger.sources.warehouse import Changes, Release, Warehouse

# Shape attributes that identify the garden's workbook and the sector.
WORKBOOK_FIELD = "PLANILHA"
SECTOR_FIELD = "SETOR"

_SHAPE_KEY = ("map_name", "shape_no")
_SECTOR_KEY = ("source_file", "sector")


def ingest_garden_maps(
    warehouse: Warehouse,
    files: DataFrame,
    clean_specimens: DataFrame,
    gazetteer: DataFrame,
) -> Release:
    """Publish the shapes in the map files and link each sector, tree and plot to its shapes.

    Gardens reuse sector codes, so sectors are keyed by workbook and code, using the first shape
    for each key. A tree is linked to its sector's shape, and a plot to every shape that contains
    its coordinate. Corrupt maps are listed in ``unreadable_maps`` and non-polygon shapes in
    ``skipped_shapes``.

    Previously ingested maps are retained. A redelivered map replaces its earlier shapes unless it
    is corrupt. The given trees and plots are then matched against all maps.
    """
    base = warehouse.current()
    with scratch_scope(warehouse.spark):
        unpacked_df = materialize(unpack_maps(files), "maps")
        delivered_maps_df = materialize(
            files.select(map_name()).distinct(), "map-names"
        )
        corrupt_maps_df = unpacked_df.filter("shape_no IS NULL").select("map_name")
        valid_maps_df = delivered_maps_df.join(corrupt_maps_df, "map_name", "anti")
        skipped_shapes_df = unpacked_df.filter("size(rings) = 0").drop("rings")
        shapes_df = with_expressions(
            unpacked_df.filter("size(rings) > 0"),
            source_file=f"nullif(attributes['{WORKBOOK_FIELD}'], '')",
            sector=f"nullif(attributes['{SECTOR_FIELD}'], '')",
        ).withColumn("outline", polygon_to_wkt("rings"))
        map_changes = (
            replace_groups(base, "map_shape", valid_maps_df, shapes_df)
            | replace_groups(base, "skipped_shapes", valid_maps_df, skipped_shapes_df)
            | replace_groups(
                base, "unreadable_maps", delivered_maps_df, corrupt_maps_df
            )
        )
        if base.n_rows("map_shape"):
            shapes_df = union_by_name(
                [shapes_df, base["map_shape"].join(valid_maps_df, "map_name", "anti")]
            )
        link_changes = Changes(
            replace=_build_shape_links(shapes_df, clean_specimens, gazetteer)
        )
        return warehouse.publish_changes(base, map_changes | link_changes)


def _build_shape_links(
    shapes_df: DataFrame, trees_df: DataFrame, gazetteer: DataFrame
) -> dict[str, DataFrame]:
    sectors_df = earliest_per_key(
        shapes_df.select(*_SECTOR_KEY, *_SHAPE_KEY).dropna(), _SECTOR_KEY, _SHAPE_KEY
    )
    plots_df = gazetteer.filter("kind = 'plot'").select(
        "place_id",
        F.expr("name AS plot"),
        parse_coordinate("coordinate").alias("point"),
    )
    plots_df = points_in_polygons(plots_df, shapes_df.select(*_SHAPE_KEY, "rings"))
    return {
        "sector_shape": sectors_df,
        "specimen_shape": lookup(
            trees_df.select(*POSITION_COLUMNS, "sector"),
            sectors_df,
            _SECTOR_KEY,
            POSITION_COLUMNS,
        ),
        "plot_shape": plots_df.select("place_id", "plot", *_SHAPE_KEY),
    }


def summarize_maps(store: Tables) -> DataFrame:
    """Return each shape's sector and outline, with counts of its linked trees and plots."""
    links_by_shape = union_by_name(
        [store["specimen_shape"], store["plot_shape"]]
    ).groupBy(*_SHAPE_KEY)
    counts_df = links_by_shape.agg(
        F.expr("count(source_row) AS n_trees"), F.expr("count(place_id) AS n_plots")
    )
    shapes_df = store["map_shape"].select(*_SHAPE_KEY, *_SECTOR_KEY, "outline")
    return shapes_df.join(counts_df, list(_SHAPE_KEY), "left").fillna(0)
