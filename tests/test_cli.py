"""End-to-end tests that run the pipeline on synthetic workbooks through the CLI."""

from dataclasses import replace

import pytest

from leafledger.catalog import all_queries
from leafledger.cli import main
from leafledger.model import layouts
from leafledger.plans.loading import views
from leafledger.plans.loading.integration import count_rows_by_layer
from leafledger.sources.warehouse import Warehouse
from tests.support.files import filled, build_workbook
from tests.support.tables import append_input_file, rows

INGA = {"family": "Fabaceae", "species_raw": "Inga vera L."}
SHEETS = {
    "bryophyte": filled(
        replace(layouts.BRYOPHYTES, sheets=["Musgos"]),
        {
            "plot": "1.0",
            "sample": "7",
            "phylum": "M",
            "family": "Bryaceae",
            "genus": "Bryum",
            "substrate": "S+RZ",
        },
        {"genus": "Bryum", "epithet": "B. cf. album", "remark": "acro"},
        {"remark": "nada", "author": " - "},
    ),
    "arboretum": filled(
        layouts.CITATIONS, INGA | {"quantity": "2"}, {"quantity": "2.0"}
    )
    | filled(layouts.SPECIMENS, INGA | {"sector": "Q1", "reproductive_status": "N/A"})
    | filled(layouts.BED_INVENTORY, INGA | {"sector_location": "Q1", "height": "2,5"}),
    "checklist": filled(
        layouts.CHECKLIST,
        INGA
        | {
            "species_raw": "Inga verra L.",
            "endemism": "sim",
            "distribution": "litoral",
        },
    ),
    "field_study": filled(
        layouts.TREE_CENSUS, INGA | {"sector": "Q2", "diameter": "30,5", "height": "-1"}
    )
    | filled(
        layouts.FLOWER_VISITS,
        INGA | {"sector": "Q1", "pollinator": " Abelha", "visits": "3.0"},
        INGA,
    ),
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("pipeline")
    for kind, sheets in SHEETS.items():
        (folder / kind).mkdir()
        (folder / kind / f"{kind}.xlsx").write_bytes(build_workbook(sheets))
    command = [
        "integrate",
        "--warehouse",
        str(folder / "store"),
        "--sources",
        *layouts.LAYOUTS,
    ]
    workbook_args = [f"{kind}={folder / kind}" for kind in SHEETS]
    main(
        [
            *command,
            "--steps",
            "stage",
            "--workbooks",
            *workbook_args,
            "--sheets",
            "bryophytes=Musgos",
        ]
    )
    append_input_file(folder, "name_register", [(1, "Inga vera")])
    main(
        [
            *command,
            "--steps",
            "clean",
            "load",
            "--register",
            f"{folder}/name_register.parquet",
        ]
    )
    return Warehouse(spark, folder / "store").current()


def test_sources_share_taxonomy_and_occurrence_id_sequence(store):
    columns = "id family genus epithet plot sample substrates remarks sector".split()
    assert rows(views.occurrence_view(store), *columns) == [
        (1, None, "Bryum", None, "1", 7, "Raiz de árvore+Solo", None, None),
        (2, None, "Bryum", "album", "1", 7, "Raiz de árvore+Solo", "acrocárpico", None),
        (3, "Fabaceae", "Inga", "vera", None, None, None, None, "Q1"),
        (4, "Fabaceae", "Inga", "vera", None, None, None, None, "Q1"),
        (5, "Fabaceae", "Inga", "vera", None, None, None, None, "Q2"),
    ]
    assert rows(
        store["bibliographic_citation"], "id_species", "source", "quantity"
    ) == [(3, "Monografia", 2)]
    assert rows(store["occurrence_arboretum"], "id", "height_m") == [
        (3, None),
        (4, 2.5),
        (5, None),
    ]


def test_field_studies_reuse_species_and_sectors(store):
    columns = (
        "source",
        "id",
        "id_species",
        "sector",
        "diameter_cm",
        "pollinator",
        "n_visits",
    )
    assert rows(views.field_study_view(store), *columns) == [
        ("flower_visits", 1, 3, "Q1", None, "abelha", 3),
        ("tree_census", 5, 3, "Q2", 30.5, None, None),
    ]
    assert rows(store["rejected_flower_visits"], "reject_reason") == [
        ("no_pollinator",)
    ]
    assert rows(store["clean_tree_census"], "needs_review") == [(True,)]


def test_corrected_checklist_name_links_status_and_distribution_to_species(store):
    corrected = rows(
        store["corrected_names"], "source", "source_row", "typed_name", "species_raw"
    )
    assert corrected == [("checklist", 2, "Inga verra L.", "Inga vera L.")]
    assert rows(store["species_status"], "id_species", "is_endemic") == [(3, True)]
    assert rows(store["species_geographic_area"]) == [(1, 3, "litoral")]


def test_strict_staging_fails_on_corrupt_workbook(store, tmp_path):
    (tmp_path / "broken.xlsx").write_bytes(b"made-up junk")
    command = [
        "integrate",
        "--warehouse",
        store.warehouse.root,
        "--sources",
        "specimens",
    ]
    with pytest.raises(SystemExit, match="broken.xlsx unreadable"):
        main([*command, "--strict", "--workbooks", f"arboretum={tmp_path}"])
    assert store.warehouse.current().number == store.number


def test_reported_counts_match_table_row_counts(store):
    counts = rows(count_rows_by_layer(store))
    assert len(counts) == 24
    for layer, name, n_rows in counts:
        assert store[name if layer == "final" else f"{layer}_{name}"].count() == n_rows


def test_audit_reports_only_placeholder_violations(spark, store, tmp_path):
    main(
        [
            "audit",
            "--warehouse",
            store.warehouse.root,
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    violations_df = spark.read.parquet(str(tmp_path / "audit")).filter(
        "n_violations > 0"
    )
    columns = ["author.name", "clean_bryophytes.author", "reproductive_status.name"]
    assert rows(violations_df) == [("placeholders", column, 1) for column in columns]


def test_table_is_exported_in_source_order(store, tmp_path):
    output_args = ["--output", str(tmp_path / "out"), "--format", "tsv"]
    main(
        ["table", "clean_bryophytes", "--warehouse", store.warehouse.root, *output_args]
    )
    lines = [
        line
        for part in sorted(tmp_path.glob("out/*.csv"))
        for line in part.read_text("utf-8").splitlines()
    ]
    assert [line.split("\t")[1] for line in lines] == ["source_row", "2", "3", "4"]


def test_lists_all_jobs_and_runs_job_by_name(spark, odd_dir, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["run", "regional_richness", odd_dir])
    assert "Chile" in capsys.readouterr().out


def test_staging_fails_instead_of_truncating_source_without_workbooks(spark, tmp_path):
    with pytest.raises(SystemExit, match="bryophyte"):
        main(
            [
                "integrate",
                "--warehouse",
                str(tmp_path),
                "--workbooks",
                f"arboretum={tmp_path}",
            ]
        )
