import random

import pytest

from leafledger.functions.geometry import parse_coordinate
from leafledger.operators.spatial import points_in_polygons
from leafledger.plans.loading import maps
from leafledger.sources.maps import read_map_folder
from tests.support.files import build_shapefile
from tests.support.tables import create_df, rows, make_sheet_rows

POINT_TYPE = "struct<x: double, y: double>"


def make_square_ring(x, y, side):
    return [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]


def test_south_and_west_coordinates_are_negative(spark):
    df = create_df(
        spark,
        "text string",
        [("10° 30' 36\"S 20° 15' 1.8\"O",), ("1°0'0\"N 2°0'0\"L",), ("?",)],
    )
    points = rows(
        df.select(parse_coordinate("text").alias("point")), "point.x", "point.y"
    )
    assert points == [(None, None), pytest.approx((-20.2505, -10.51)), (2.0, 1.0)]


def test_grid_spatial_join_matches_brute_force(spark):
    rng = random.Random(9)
    squares = [
        (rng.uniform(-3, 3), rng.uniform(-3, 3), 2 ** rng.uniform(-3, 3))
        for _ in range(60)
    ]
    coordinates = [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(200)]
    coordinates += [(0.1, 0.2)] * 300
    polygons_df = create_df(
        spark,
        f"s int, rings array<array<{POINT_TYPE}>>",
        [(n, [make_square_ring(*s)]) for n, s in enumerate(squares)],
    )
    points_df = create_df(
        spark, f"p int, point {POINT_TYPE}", [*enumerate(coordinates), (-1, None)]
    )
    assert rows(points_in_polygons(points_df, polygons_df), "p", "s") == [
        (p, s)
        for p, (x, y) in enumerate(coordinates)
        for s, (left, bottom, side) in enumerate(squares)
        if left < x < left + side and bottom < y < bottom + side
    ]


def test_ingest_links_shapes_to_sectors_trees_and_plots(spark, tmp_path, warehouse):
    polygon_with_hole = [
        make_square_ring(0.0, 0.0, 4.0),
        make_square_ring(1.5, 1.5, 1.0),
    ]
    shapes = [
        (["a.xlsx", "Área 1"], polygon_with_hole),
        (["a.xlsx", "Q2"], []),
        (["b.xlsx", "Q2"], [make_square_ring(5.0, 5.0, 1.0)]),
    ]
    shp, dbf = build_shapefile([maps.WORKBOOK_FIELD, "setor"], shapes)
    (tmp_path / "maps").mkdir()
    # The second shapefile is deliberately truncated, and the third has no .dbf attribute table.
    for name, content in {
        "one.shp": shp,
        "one.dbf": dbf,
        "two.shp": shp[:-9],
        "two.dbf": dbf,
        "three.shp": shp,
    }.items():
        (tmp_path / "maps" / name).write_bytes(content)
    trees_df = create_df(
        spark,
        "specimen_rows",
        make_sheet_rows([{"sector": "Área 1"}, {"sector": "Q2"}, {}]),
    )
    plots = [
        (1, "plot", "dry", None, "1°0'0\"N 1°0'0\"E"),
        (2, "plot", "pond", None, "2°0'0\"N 2°0'0\"E"),
    ]

    files_df = read_map_folder(spark, str(tmp_path / "maps"))
    snapshot = maps.ingest_garden_maps(
        warehouse, files_df, trees_df, create_df(spark, "gazetteer", plots)
    )
    assert rows(snapshot["map_shape"], "shape_no", "rings") == [
        (1, polygon_with_hole),
        (3, shapes[2][1]),
    ]
    assert rows(snapshot["specimen_shape"], "source_row", "shape_no") == [
        (2, 1),
        (3, None),
        (4, None),
    ]
    assert rows(snapshot["plot_shape"], "plot", "shape_no") == [("dry", 1)]
    assert rows(maps.summarize_maps(snapshot), "shape_no", "n_trees", "n_plots") == [
        (1, 1, 1),
        (3, 0, 0),
    ]
    assert snapshot.n_rows("unreadable_maps") == 2
    assert rows(snapshot["skipped_shapes"], "shape_no") == [(2,)]


def test_ingest_replaces_only_readable_maps_in_batch(spark, warehouse):
    trees_df = create_df(
        spark, "specimen_rows", make_sheet_rows([{"sector": "Q1"}, {"sector": "Q2"}])
    )
    plots_df = create_df(
        spark, "gazetteer", [(1, "plot", "dry", None, "1°0'0\"N 1°0'0\"E")]
    )

    def build_sector_map(*sectors):
        shapes = [
            (["a.xlsx", sector], [make_square_ring(0.0, 0.0, 2.0)])
            for sector in sectors
        ]
        return build_shapefile([maps.WORKBOOK_FIELD, maps.SECTOR_FIELD], shapes)

    def ingest_map(name, shp, dbf):
        files = [(f"{name}.shp", shp), (f"{name}.dbf", dbf)]
        files = create_df(spark, "file_path string, content binary", files)
        snapshot = maps.ingest_garden_maps(warehouse, files, trees_df, plots_df)
        matched_maps = [
            name
            for _, name in rows(snapshot["specimen_shape"], "source_row", "map_name")
        ]
        assert rows(snapshot["plot_shape"], "map_name") == rows(
            snapshot["map_shape"], "map_name"
        )
        return matched_maps, rows(snapshot["unreadable_maps"])

    assert ingest_map("north", *build_sector_map("Q1")) == (["north", None], [])
    assert ingest_map("south", *build_sector_map("Q2")) == (["north", "south"], [])
    # Arbitrary bytes simulate a corrupt shapefile.
    assert ingest_map("north", b"junk", b"junk") == (["north", "south"], [("north",)])
    assert ingest_map("north", *build_sector_map()) == ([None, "south"], [])
