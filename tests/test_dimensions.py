import pytest
from pyspark.sql import functions as F

from leafledger.model.columns import LONG, TEXT, schema
from leafledger.model.store import REMARK, SPECIES, TABLES, TAXONOMY
from leafledger.operators import dimensions, facts
from leafledger.plans.loading.changes import build_dimension_table
from leafledger.plans.loading.taxa import TAXON
from tests.support.tables import create_df, rows

TAXON_SCHEMA = schema(n=LONG, **dict.fromkeys(TAXON, TEXT))
FIRST_BATCH = [
    (None, "Myrtaceae", "Eugenia", "uniflora", None, "L."),
    ("Musgos", "Pottiaceae", "Barbula", "indica", "var. nana", None),
    (None, "Lauraceae", "Eugenia", "florida", None, None),
    (None, None, "Solitaria", None, None, "DC."),
    (None, "Myrtaceae", None, None, None, None),
    (None, "Myrtaceae", "Eugenia", "uniflora", None, "L."),
]
SECOND_BATCH = [
    ("Musgos", "Bryaceae", "Bryum", "album", None, "Sm."),
    (None, "Myrtaceae", "Eugenia", "uniflora", None, "L."),
    ("Hepáticas", "Myrtaceae", "Eugenia", "nova", None, "DC."),
    (None, None, None, "orfa", None, None),
]


def extend(spark, stored_tables, taxa):
    batch_df = create_df(
        spark, TAXON_SCHEMA, [(n, *taxon) for n, taxon in enumerate(taxa)][::-1]
    )
    registry = dimensions.get_or_create_dimensions(
        stored_tables, batch_df, TAXONOMY, ["n"]
    )
    tables = {
        r.table: build_dimension_table(registry, r).select(TABLES[r.table].names)
        for r in TAXONOMY
    }
    return {name: create_df(spark, df.schema, rows(df)) for name, df in tables.items()}


@pytest.fixture(scope="module")
def first(spark):
    return extend(spark, {}, FIRST_BATCH)


def test_ids_follow_first_seen_order_and_names_resolve_to_highest_id(first):
    assert rows(first["family"]) == [
        (1, None, "Myrtaceae"),
        (2, 1, "Pottiaceae"),
        (3, None, "Lauraceae"),
    ]
    assert rows(first["genus"]) == [
        (1, 1, "Eugenia"),
        (2, 2, "Barbula"),
        (3, 3, "Eugenia"),
        (4, None, "Solitaria"),
    ]
    assert rows(first["species"]) == [
        (1, 3, 1, "uniflora", None),
        (2, 2, None, "indica", "var. nana"),
        (3, 3, None, "florida", None),
        (4, 4, 2, None, None),
    ]


def test_later_batch_preserves_ids_but_may_update_foreign_keys(spark, first):
    second = extend(spark, first, SECOND_BATCH)
    assert rows(second["phylum"]) == [(1, "Musgos"), (2, "Hepáticas")]
    assert rows(second["family"])[3:] == [(4, 1, "Bryaceae"), (5, 2, "Myrtaceae")]
    assert rows(second["genus"]) == [
        (1, 5, "Eugenia"),
        *rows(first["genus"])[1:],
        (5, 4, "Bryum"),
    ]
    new_species = [
        (5, 5, 3, "album", None),
        (6, 3, 2, "nova", None),
        (7, None, None, "orfa", None),
    ]
    assert rows(second["species"]) == rows(first["species"]) + new_species


def test_stored_entry_with_null_name_is_kept_but_never_matched(spark, first):
    stored_tables = {
        "species": create_df(
            spark, first["species"].schema, [(7, 99, None, None, None)]
        )
    }
    batch_df = create_df(spark, TAXON_SCHEMA, [(1,), (2, None, None, "Inga")])
    entries = dimensions.get_or_create_dimensions(
        stored_tables, batch_df, TAXONOMY, ["n"]
    )[SPECIES]
    assert rows(entries.all, "id", "is_new") == [(7, False), (8, True)]
    assert rows(entries.by_key.table, "id_species") == [(8,)]


def test_array_items_get_ids_in_code_point_order_and_bridge_is_deduplicated(spark):
    stored_tables = {
        "remark": create_df(spark, "id bigint, comment string", [(5, "b")])
    }
    data = [(1, ["é", "b", "é"]), (2, ["Z", "a"]), (3, [])]
    records_df = create_df(spark, "id bigint, items array<string>", data)
    entries = dimensions.get_or_create_from_arrays(
        stored_tables, records_df, "items", REMARK
    )
    assert rows(entries.all, "id", "remark") == [(5, "b"), (6, "Z"), (7, "a"), (8, "é")]
    assert rows(facts.build_bridge(records_df, "items", entries, "owner")) == [
        (1, 5),
        (1, 8),
        (2, 6),
        (2, 7),
    ]


def test_facts_reuse_ids_by_origin_and_rejected_rows_get_no_id(spark):
    origin_cols = ["sheet", "row"]
    stored_df = create_df(
        spark,
        "id bigint, sheet string, row int",
        [(4, None, 3), (6, None, 3), (9, "x", 2)],
    )
    batch = create_df(
        spark, "sheet string, row int", [(None, row) for row in (10, 9, 3, 2)]
    )
    batch = facts.assign_fact_ids(
        stored_df, batch, origin_cols, origin_cols, F.expr("row <> 9")
    )
    assert rows(batch.rows, "row", "id") == [(2, 10), (3, 6), (9, None), (10, 11)]
    assert (batch.last_row_no, batch.n_known, batch.n_new) == (4, 1, 2)


def test_id_sequences_increment_independently(spark):
    records = [
        (n, kind, 5 if n == 2 else None, n != 3) for n, kind in enumerate("abaaba")
    ]
    df = create_df(spark, "n int, kind string, id bigint, is_fact boolean", records)
    batch = facts.assign_new_ids(
        df, ["n"], {"kind = 'a'": 100, "kind = 'b'": None}, [{"n": 2}]
    )
    expected = [101, 1, 5, None, 2, 102]
    assert rows(batch.rows, "row_no", "id") == list(enumerate(expected, 1))
