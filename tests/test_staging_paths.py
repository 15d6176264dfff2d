"""Test that batch, delivery and streaming loads share staging tables, using synthetic workbooks."""

from functools import partial
from itertools import permutations

from leafledger.model.layouts import BED_INVENTORY, CITATIONS, SPECIMENS
from leafledger.plans.staging.deliveries import stage_delivery, stage_whole_deliveries
from leafledger.plans.staging.jobs import stage_workbooks
from leafledger.runtime import in_parallel
from leafledger.sources.warehouse import Warehouse
from leafledger.streaming import queries
from tests.support.files import filled, build_workbook
from tests.support.tables import timestamp_at, append_input_file, create_df, rows


def make_workbook_row(path, hour, species_name, layouts=(CITATIONS, BED_INVENTORY)):
    sheets = filled(SPECIMENS, {"species_raw": species_name})
    for layout in layouts:
        sheets |= filled(layout, {"species_raw": species_name})
    return (
        path,
        "arboretum",
        timestamp_at(hour),
        build_workbook(sheets) if species_name else b"junk",
    )


WORKBOOKS_BY_SOURCE = {
    "batch": [
        make_workbook_row("b/one", 1, "Old"),
        make_workbook_row("b/two", 3, None),
        make_workbook_row("b/three", 1, "Old", ()),
    ],
    "delivery": [
        make_workbook_row("d/one", 2, "Older"),
        make_workbook_row("d/two", 2, "Old"),
        make_workbook_row("d/three", 2, "Ceiba"),
    ],
    "stream": [
        make_workbook_row("s/one", 3, "Inga"),
        make_workbook_row("s/four", 1, "Ficus", ()),
        make_workbook_row("b/two", 3, None),
    ],
}


def collect_release_tables(release):
    return {name: rows(table.drop("loaded_at")) for name, table in release.items()}


def test_ingestion_modes_in_any_order_match_single_batch(spark, tmp_path):
    append_input_file(tmp_path, "workbooks", WORKBOOKS_BY_SOURCE["stream"])

    def stage_in_order(*modes):
        warehouse = Warehouse(spark, bucket_rows=100)
        for mode in modes:
            if mode == "stream":
                queries.stream_stage_workbooks(spark, str(tmp_path), warehouse.root)
            else:
                stage_fn = stage_workbooks if mode == "batch" else stage_delivery
                stage_fn(
                    warehouse, create_df(spark, "workbooks", WORKBOOKS_BY_SOURCE[mode])
                )
        return collect_release_tables(warehouse.current())

    all_workbooks_df = create_df(
        spark,
        "workbooks",
        {
            row
            for workbook_rows in WORKBOOKS_BY_SOURCE.values()
            for row in workbook_rows
        },
    )
    expected = collect_release_tables(
        stage_workbooks(Warehouse(spark), all_workbooks_df)
    )
    assert [row[4] for row in expected["staging_specimens"]] == [
        "Ficus",
        "Inga",
        "Ceiba",
    ]
    actual = in_parallel(
        spark,
        (
            partial(stage_in_order, *modes)
            for modes in permutations(WORKBOOKS_BY_SOURCE)
        ),
    )
    assert actual == 6 * [expected]


def test_rejected_delivery_leaves_staging_tables_unchanged(spark, warehouse):
    before = stage_workbooks(
        warehouse, create_df(spark, "workbooks", WORKBOOKS_BY_SOURCE["batch"])
    )
    invalid_delivery = [
        make_workbook_row("late/one", 9, "Inga"),
        make_workbook_row("late/five", 9, None),
    ]
    after = stage_whole_deliveries(
        warehouse, create_df(spark, "workbooks", invalid_delivery)
    )
    assert after.changed_since(before) == ["refused_deliveries"]


def test_staged_rows_without_version_metadata_are_preserved(spark, warehouse):
    staged = stage_workbooks(
        Warehouse(spark), create_df(spark, "workbooks", WORKBOOKS_BY_SOURCE["delivery"])
    )
    warehouse.replace_table("staging_specimens", staged["staging_specimens"])
    after = stage_delivery(
        warehouse, create_df(spark, "workbooks", [make_workbook_row("one", 0, "Inga")])
    )
    expected = [("one", "Inga"), ("three", "Ceiba"), ("two", "Old")]
    assert rows(after["staging_specimens"], "source_file", "species_raw") == expected


def test_sources_support_sequential_staging_and_full_refresh(spark, warehouse):
    workbooks_df = create_df(
        spark,
        "workbooks",
        WORKBOOKS_BY_SOURCE["batch"] + WORKBOOKS_BY_SOURCE["stream"][:2],
    )
    for layout in (CITATIONS, SPECIMENS):
        sequential_release = stage_workbooks(warehouse, workbooks_df, [layout])
    combined_release = stage_workbooks(
        Warehouse(spark), workbooks_df, [CITATIONS, SPECIMENS]
    )
    assert collect_release_tables(sequential_release) == collect_release_tables(
        combined_release
    )
    oldest_df = create_df(spark, "workbooks", WORKBOOKS_BY_SOURCE["batch"][:1])
    refreshed_release = stage_workbooks(warehouse, oldest_df, [SPECIMENS], fresh=True)
    assert rows(
        refreshed_release["staging_specimens"], "source_file", "species_raw"
    ) == [("one", "Old")]


def test_stream_with_backfill_matches_stream_only(spark, medium_dir):
    backfilled_df = queries.backfill_streamed_workbooks(spark, medium_dir)
    assert rows(backfilled_df) == rows(
        queries.stream_stage_workbooks(spark, medium_dir)
    )
