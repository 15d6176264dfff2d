"""Migrate a legacy database that was populated without constraint checks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, union_by_name, union_with_tag
from leafledger.model.columns import ORIGIN_COLUMNS, SPECIES_KEY
from leafledger.model.store import (
    CORE_TABLES,
    HAS_ORIGIN,
    PARTITION_KEYS,
    TAXONOMY,
    get_constraints,
)
from leafledger.operators.constraints import ForeignKey, UniqueKey
from leafledger.operators.dimensions import to_dimension_table, with_parent_names
from leafledger.operators.facts import assign_fact_ids, fact_table
from leafledger.operators.joins import (
    join_in_blocks,
    Lookup,
    lookup,
    prefilter_by_keys,
    resolve_foreign_keys,
)
from leafledger.operators.merge import find_repeated_keys, replace_by_key
from leafledger.operators.ordered import sample_split_points
from leafledger.partitions import get_stored_table
from leafledger.plans.loading.changes import (
    build_dimension_changes,
    build_dimension_table,
    build_fact_changes,
    register_rows,
)
from leafledger.plans.loading.checks import INHERITED_IDS
from leafledger.plans.loading.kinds import as_living
from leafledger.plans.loading.records import IDENTIFICATION, assign_record_ids
from leafledger.plans.loading.taxa import tree_taxa
from leafledger.plans.loading.views import species_classification_view
from leafledger.runtime import materialize
from leafledger.sources.warehouse import Changes, Warehouse

# The legacy database has one source per position and no source column, so the origin key omits it.
RELOADED_KEYS = [
    replace(key, columns=ORIGIN_COLUMNS) if key.name == "occurrence_origin" else key
    for key in get_constraints(CORE_TABLES)
]
LINEAGE_KEYS = [
    UniqueKey("lineage_id", "lineage", ["id"], primary=True),
    UniqueKey("lineage_origin", "lineage", ORIGIN_COLUMNS),
    UniqueKey("occurrence_id", "occurrence", ["id"], primary=True),
    UniqueKey(
        "occurrence_lineage",
        "occurrence",
        ["id_lineage"],
        scope="id_lineage IS NOT NULL",
    ),
    ForeignKey("occurrence.id_lineage", "occurrence", "id_lineage", "lineage"),
]
VALID_FILE_KEYS = [
    UniqueKey("occurrence_id", "occurrence", ["id"], primary=True),
    UniqueKey("occurrence_origin", "occurrence", ORIGIN_COLUMNS, scope=HAS_ORIGIN),
    UniqueKey("occurrence_detail_id", "occurrence_detail", ["id"], primary=True),
    ForeignKey("occurrence_detail.id", "occurrence_detail", "id", "occurrence"),
]

_RELOADED_COLUMNS = ("id_species", "basis_of_record", "identification_qualifier")


def _record_legacy_max_ids(tables: Tables) -> Changes:
    """Record each legacy table's max id. Legacy rows may violate constraints; new rows must not."""
    ids = union_with_tag(
        {name: df.select("id") for name, df in tables.items()}, "table"
    )
    return Changes(
        marks={INHERITED_IDS: dict(ids.groupBy("table").max("id").collect())}
    )


def build_taxonomy_changes(taxonomy: Tables) -> Changes:
    """Convert the five legacy taxonomy tables to dimension tables with natural keys for loading."""
    tables = {
        rank.table: to_dimension_table(with_parent_names(taxonomy, rank), rank)
        for rank in TAXONOMY
    }
    return Changes(replace=tables, partition_by=PARTITION_KEYS)


def import_legacy_taxonomy(warehouse: Warehouse, taxonomy: Tables) -> None:
    """Seed the store from a legacy taxonomy if it has no species yet, preserving all ids.

    Duplicate and orphaned entries are kept because legacy records may reference them.
    """
    base = warehouse.current()
    if not base.n_rows("species"):
        warehouse.publish_changes(
            base, build_taxonomy_changes(taxonomy) | _record_legacy_max_ids(taxonomy)
        )


def reload_specimens(stored: Tables, clean: DataFrame, *, adopt: bool) -> Changes:
    """Upsert cleaned specimens into the taxonomy and occurrences of a legacy database.

    Set ``adopt`` when the legacy tables are not in the warehouse yet, to write them in full.
    ``reload_outcomes`` records whether each specimen was 'inserted', 'updated' or 'unchanged'.
    """
    occurrences = get_stored_table(stored, "occurrence")
    if "origin_source" in occurrences.schema.names:
        raise ValueError(
            "This is an integrated store; load specimens into it as a source."
        )
    batch = assign_record_ids(occurrences, tree_taxa(clean), IDENTIFICATION)
    registry = register_rows(stored, batch.rows, batch.last_row_no, TAXONOMY)
    incoming = materialize(
        fact_table(as_living(batch.facts), occurrences.schema, registry), "loaded"
    )

    values_expr = f"struct({', '.join(_RELOADED_COLUMNS)})"
    existing = prefilter_by_keys(occurrences.near(incoming), incoming.select("id"))
    existing = existing.selectExpr("id", f"{values_expr} AS old")
    outcome = f"""CASE WHEN old IS NULL THEN 'inserted'
                       WHEN old <=> {values_expr} THEN 'unchanged'
                       ELSE 'updated' END AS outcome"""
    outcomes = join_in_blocks(incoming, [existing], ["id"], "left").selectExpr(
        "id", outcome
    )
    changes = Changes(replace={"reload_outcomes": outcomes})
    if not adopt:
        fact_changes = build_fact_changes(
            stored, batch, {"occurrence": incoming}, bridges={}
        )
        return changes | build_dimension_changes(stored, registry) | fact_changes
    tables = {rank.table: build_dimension_table(registry, rank) for rank in TAXONOMY}
    tables["occurrence"] = replace_by_key(occurrences.rows, incoming, ["id"])
    return (
        changes
        | Changes(replace=tables)
        | _record_legacy_max_ids({name: stored[name] for name in tables})
    )


def with_reload_outcomes(store: Tables) -> DataFrame:
    """Return every occurrence with its outcome from the last reload."""
    outcomes = join_in_blocks(
        store["occurrence"], [store["reload_outcomes"]], ["id"], "left"
    )
    return outcomes.fillna({"outcome": "untouched"})


def _normalize_origins(occurrences: DataFrame) -> DataFrame:
    """Replace empty ``origin_sheet`` values with null."""
    return occurrences.withColumn("origin_sheet", F.expr("nullif(origin_sheet, '')"))


def normalize_lineage(facts: Tables, lineage: DataFrame | None = None) -> Changes:
    """Move the fact tables' origin columns into one ``lineage`` table, appending to it if given.

    Each origin is linked to its first fact, ordered by table and then by id. Other facts with the
    same origin get a null ``id_lineage`` and are listed in ``lineage_duplicates``.
    """
    fact_origins = union_by_name(
        _normalize_origins(table)
        .filter(HAS_ORIGIN)
        .selectExpr(
            f"struct({table_no} AS number, '{name}' AS fact_table, id) AS fact",
            *ORIGIN_COLUMNS,
        )
        for table_no, (name, table) in enumerate(facts.items())
    )
    first_facts = fact_origins.groupBy(*ORIGIN_COLUMNS).agg(F.expr("min(fact) AS fact"))
    splits = sample_split_points(fact_origins, ["fact"])
    linked = assign_fact_ids(
        lineage, first_facts, ORIGIN_COLUMNS, ["fact"], splits=splits
    ).rows

    changes = Changes(
        append={"lineage": linked.filter("NOT is_known").select("id", *ORIGIN_COLUMNS)}
    )
    for name, table in facts.items():
        lineage_ids = linked.filter(f"fact.fact_table = '{name}'").selectExpr(
            "fact.id", "id AS id_lineage"
        )
        changes.replace[name] = table.drop(*ORIGIN_COLUMNS).join(
            lineage_ids, "id", "left"
        )
    duplicates = fact_origins.join(linked, "fact", "anti").select(
        "fact.fact_table", "fact.id", *ORIGIN_COLUMNS
    )
    return changes | Changes(replace={"lineage_duplicates": duplicates})


def lineage_view(store: Tables, table: str = "occurrence") -> DataFrame:
    """Join a fact table to its origins, with ``lineage_status`` explaining any missing lineage."""
    duplicates = store["lineage_duplicates"].filter(f"fact_table = '{table}'")
    facts = store[table].join(
        duplicates.selectExpr("id", "'duplicate' AS lineage_status"), "id", "left"
    )
    lineage = store["lineage"].withColumnRenamed("id", "id_lineage")
    status = F.expr(
        "coalesce(lineage_status, if(id_lineage IS NULL, 'no_origin', 'linked'))"
    )
    return lookup(facts, lineage, ["id_lineage"], ["id"]).withColumn(
        "lineage_status", status
    )


def publish_valid_files(
    species: DataFrame, occurrences: DataFrame, details: DataFrame
) -> Changes:
    """Publish the occurrences and detail rows of origin files with no invalid occurrences.

    An occurrence is invalid if it references an unknown species, does not have exactly one detail
    row, or has a duplicate origin. ``file_audit`` records the validation result for every file.
    """
    rows = _normalize_origins(occurrences)
    duplicate_origins = find_repeated_keys(
        rows.filter(HAS_ORIGIN), ORIGIN_COLUMNS
    ).withColumnRenamed("n_rows", "n_sharing")
    known_species = species.selectExpr("id AS id_species", "true AS is_known")
    rows = resolve_foreign_keys(
        rows,
        [
            Lookup(known_species, ["id_species"]),
            Lookup(duplicate_origins, ORIGIN_COLUMNS),
        ],
        ["id"],
    )
    rows = rows.join(
        details.groupBy("id").agg(F.expr("count(1) AS n_details")), "id", "left"
    )
    is_invalid = """(id_species IS NOT NULL AND is_known IS NULL)
                OR n_details IS DISTINCT FROM 1
                OR n_sharing IS NOT NULL"""
    audit = rows.groupBy("origin_file").agg(
        F.expr("count(1) AS n_occurrences"), F.expr(f"count_if({is_invalid}) AS n_bad")
    )
    audit = materialize(
        audit.withColumn("published", F.expr("n_bad = 0")), "file-audit"
    )

    audited = lookup(
        occurrences, audit.select("origin_file", "published"), ["origin_file"], ["id"]
    )
    valid_occurrences = audited.filter("published").drop("published")
    valid_details = details.join(valid_occurrences, "id", "semi")
    return Changes(
        replace={
            "occurrence": valid_occurrences,
            "occurrence_detail": valid_details,
            "file_audit": audit,
        }
    )


def publication_report(store: Tables) -> DataFrame:
    """Return each file's audit result with its published occurrence and detail row counts."""
    detail_counts = store["occurrence_detail"].groupBy("id").count()
    published_rows = (
        store["occurrence"]
        .join(detail_counts, "id", "left")
        .selectExpr("origin_file", "id", "count")
    )
    return (
        union_by_name([store["file_audit"], published_rows])
        .groupBy("origin_file")
        .agg(
            *(
                F.expr(f"max({name}) AS {name}")
                for name in ("n_occurrences", "n_bad", "published")
            ),
            F.expr("count(id) AS n_published_occurrences"),
            F.expr("coalesce(sum(count), 0) AS n_published_satellites"),
        )
    )


def flatten_legacy_occurrences(legacy: Tables) -> DataFrame:
    """Flatten a legacy database into one record per occurrence, with its full scientific name."""
    trees = legacy["occurrence_arboretum"].selectExpr(
        "id", "registration_number AS catalog_number", "sector AS locality"
    )
    records = lookup(
        legacy["occurrence"],
        species_classification_view(legacy),
        ["id_species"],
        ["id"],
    )
    records = records.join(trees, "id", "left")
    records = records.join(
        legacy["occurrence_bryophyte"].select("id", "plot"), "id", "left"
    )
    name_parts = ", ".join(f"nullif({part}, '')" for part in SPECIES_KEY)
    return records.selectExpr(
        "id AS occurrence_id",
        "basis_of_record",
        f"nullif(concat_ws(' ', {name_parts}), '') AS scientific_name",
        "family",
        "genus",
        "identification_qualifier",
        "catalog_number",
        "locality",
        "plot",
    )
