from functools import partial

from leafledger.plans.cleaning.trees import (
    clean_bed_inventory,
    clean_checklist,
    clean_specimens,
)
from leafledger.plans.loading import kinds
from leafledger.plans.loading.changes import run_load
from leafledger.plans.loading.records import load_records
from leafledger.plans.loading.species import load_species_status
from leafledger.plans.maintenance import queries, unify
from leafledger.sources.warehouse import Warehouse
from leafledger.statements import build_statement
from tests.support.tables import (
    count_row_occurrences,
    create_df,
    rows,
    run_sql,
    make_sheet_rows,
)

# (raw species name, row count, 1-based index in this list of the name it merges into)
NAMES = [
    ("Inga vera Wild", 1, 2),
    ("Inga vera Willd.", 3, 2),
    ("Inga vera Willd", 2, 2),
    ("Inga vera", 9, 2),
    ("Ficus alba Mart.", 2, 6),
    ("Ficus alba Mart", 2, 6),
    ("Ficus alba Kunth", 1, 7),
    ("Ficus alba", 1, 8),
    ("Ficus alba var. nana", 1, 9),
    ("Morfo-Espécie 1", 1, 10),
    ("Inga vera (L.) Willd.", 1, 2),
]


def load_trees(warehouse, names, source_file):
    raw_rows = make_sheet_rows([{"species_raw": name} for name in names], source_file)
    staged_df = create_df(warehouse.spark, "specimen_rows", raw_rows)
    return load_records(warehouse, {kinds.SPECIMENS: clean_specimens(staged_df)})


def test_merges_spelling_variants_remaps_foreign_keys_and_keeps_conflicts(spark):
    warehouse = Warehouse(spark, bucket_rows=3)
    load_trees(
        warehouse, [name for name, n, _ in NAMES for _ in range(n)] + [None], "a"
    )
    status_records = [
        {
            "species_raw": "Inga vera",
            "origin": "Exótica",
            "phytogeographic_domain": "Mata,Pampa",
        },
        {
            "species_raw": "Inga vera Willd.",
            "origin": "Nativa",
            "phytogeographic_domain": "Mata",
        },
    ]
    beds_df = clean_bed_inventory(
        create_df(spark, "bed_rows", make_sheet_rows(status_records))
    )
    checklists_df = clean_checklist(create_df(spark, "checklist_rows", []))
    before = run_load(
        warehouse, partial(load_species_status, beds=beds_df, checklists=checklists_df)
    )

    after = unify.unify_split_species(warehouse)
    canonical_ids = {n: canonical_id for n, (*_, canonical_id) in enumerate(NAMES, 1)}
    assert rows(unify.unification_report(after), "id", "kept_id", "n_occurrences") == [
        (n, canonical_id, sum(count for _, count, target_id in NAMES if target_id == n))
        for n, canonical_id in canonical_ids.items()
    ]
    assert rows(after["occurrence"]) == [
        (n, canonical_ids.get(species), *rest)
        for n, species, *rest in rows(before["occurrence"])
    ]
    assert rows(after["author_conflicts"], "id", "leader_id", "author") == [
        (7, 6, "Kunth")
    ]
    assert rows(after["species_status"], "id_species", "origin") == [(2, "Nativa")]
    assert rows(after["species_domain"]) == [(2, 1), (2, 2)]
    # The merge removed the highest id, which must not be reused.
    next_release = load_trees(warehouse, ["Inga vera Willd.", "Ceiba nova"], "b")
    assert rows(
        next_release["occurrence"].filter("origin_file = 'b'"), "id_species"
    ) == [(2,), (12,)]


def test_report_lists_all_species_and_preserves_fact_counts(spark, odd_dir):
    report = queries.unify_split_species(spark, odd_dir).toArrow()
    species = run_sql(odd_dir, build_statement("reconcile_species"))
    key_columns = ["id", "genus", "epithet", "infraspecific", "author"]
    assert count_row_occurrences(report.select(key_columns)) == count_row_occurrences(
        species.select(key_columns)
    )

    report, n_rows = report.to_pylist(), {
        row["id"]: row["n_rows"] for row in species.to_pylist()
    }
    for row in report:
        merged_count = sum(
            n_rows[other["id"]] for other in report if other["kept_id"] == row["id"]
        )
        assert row["n_occurrences"] + row["n_citations"] == merged_count
    genus_only_rows = [row for row in report if row["epithet"] is None]
    assert any(row["id"] != row["kept_id"] for row in genus_only_rows)
    for row in genus_only_rows:
        candidates = [
            (r["author"] is not None, r["id"])
            for r in genus_only_rows
            if r["genus"] == row["genus"]
        ]
        assert row["kept_id"] == min(candidates)[1]
