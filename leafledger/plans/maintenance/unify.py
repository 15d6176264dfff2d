"""Merge species that differ only by author spelling or a missing author.

Loads match authors exactly to avoid false merges. This job is a curation step that runs
afterwards. A later load that contains a merged spelling recreates it as a separate species.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, union_by_name, union_with_tag
from leafledger.model.columns import SPECIES_KEY
from leafledger.model.store import (
    AREA,
    FOREIGN_KEYS,
    PARTITION_KEYS,
    SPECIES,
    TABLES,
    get_constraints,
    primary_key,
)
from leafledger.operators.dimensions import get_natural_keys
from leafledger.operators.joins import lookup, split_by_bloom_filter
from leafledger.operators.merge import earliest_per_key
from leafledger.plans.matching.taxonomy import classify_author_variants
from leafledger.runtime import materialize, scratch_scope
from leafledger.sources.warehouse import Changes, Release, Revision, Warehouse

MERGED_SPECIES = "merged_species"
AUTHOR_CONFLICTS = "author_conflicts"

_TAXON_COLUMNS = SPECIES_KEY[:-1]
_SPECIES_FOREIGN_KEYS = [key for key in FOREIGN_KEYS if key.parent == SPECIES.table]
_FACT_TABLE_BY_COUNT_COLUMN = {
    "n_occurrences": "occurrence",
    "n_citations": "bibliographic_citation",
}


def unify_split_species(warehouse: Warehouse) -> Release:
    """Apply `plan_merges` and remap all species references in a single validated release.

    Each merged id and key is appended to ``merged_species`` with its ``kept_id``.
    ``author_conflicts`` lists the species left unmerged because their author is a different person.
    """
    base = warehouse.create_missing(TABLES)
    with scratch_scope(warehouse.spark):
        plan = materialize(plan_merges(base), "merges")
        merged = plan.filter("id <> kept_id").select("id", "kept_id", *SPECIES_KEY)
        conflicts = plan.filter("variant_class = 'conflict'")
        changes = Changes(
            replace={
                AUTHOR_CONFLICTS: conflicts.select(
                    "id", "leader_id", *SPECIES_KEY, "n_rows"
                )
            },
            append={MERGED_SPECIES: merged},
            partition_by=PARTITION_KEYS,
        )
        changes.revise[SPECIES.table] = Revision(
            merged.withColumnsRenamed(SPECIES.stored_names),
            lambda stored: stored.join(merged, "id", "anti"),
        )
        id_mapping = merged.selectExpr("id AS id_species", "kept_id")
        for table_name in (
            key.table for key in _SPECIES_FOREIGN_KEYS if base.n_rows(key.table)
        ):
            changes |= _remap_species_references(
                table_name, base[table_name], id_mapping
            )
        constraints = [*get_constraints([SPECIES.table]), *_SPECIES_FOREIGN_KEYS]
        return warehouse.publish_checked(base, changes, constraints)


def plan_merges(store: Tables) -> DataFrame:
    """Assign each species a ``kept_id``: the id it merges into, or its own id if it is not merged.

    Species that differ only by author form one taxon, whose canonical species (``leader_id``) has
    the author with the most records. Other spellings merge into it unless they conflict with it.
    The species without an author merges into it only if the taxon has no conflicts. Genus-only taxa
    ignore authors: all their species merge into the one without an author, or else the lowest id.
    """
    species = _with_fact_counts(get_natural_keys(store, SPECIES), store)
    species = species.selectExpr(
        "id", *SPECIES_KEY, f"{' + '.join(_FACT_TABLE_BY_COUNT_COLUMN)} AS n_rows"
    )
    species = materialize(species, "species")
    variants = classify_author_variants(species.dropna(subset=["epithet", "author"]))
    species = species.join(variants.select("id", "variant_class"), "id", "left")
    species = materialize(species, "variants")
    taxa = species.groupBy(*_TAXON_COLUMNS).agg(
        F.expr(
            "min_by(id, if(author IS NULL, NULL, struct(-n_rows, author))) AS leader_id"
        ),
        F.expr("coalesce(min(if(author IS NULL, id, NULL)), min(id)) AS bare_id"),
        F.expr("any(variant_class <=> 'conflict') AS is_disputed"),
        F.expr("count(1) > 1 AS is_split"),
    )
    kept_id_expr = """CASE WHEN epithet IS NULL THEN bare_id
                      WHEN author IS NULL AND NOT is_disputed THEN leader_id
                      WHEN variant_class <> 'conflict' THEN leader_id END"""
    species = lookup(species, taxa.filter("is_split"), _TAXON_COLUMNS, ["id"])
    return species.withColumn("kept_id", F.expr(f"coalesce({kept_id_expr}, id)"))


def _remap_species_references(
    table_name: str, table: DataFrame, id_mapping: DataFrame
) -> Changes:
    """Remap ``id_species``. Keep all facts; deduplicate other rows, preferring the survivor's."""

    def remap_ids(df: DataFrame) -> DataFrame:
        joined = lookup(df, id_mapping, ["id_species"], df.columns)
        id_columns = {
            "old_id": F.col("id_species"),
            "id_species": F.coalesce("kept_id", "id_species"),
        }
        return joined.withColumns(id_columns)

    if "origin_file" in table.columns:
        merged_ids = id_mapping.select("id_species")
        candidates = split_by_bloom_filter(
            table.select("id", "id_species", "origin_file"), merged_ids
        ).candidates
        affected = remap_ids(candidates).dropna(subset="kept_id")
        rewrite = Revision(
            affected, lambda df: remap_ids(df).select(*table.columns), merged_ids
        )
        return Changes(revise={table_name: rewrite})
    key_columns = (
        list(AREA.columns) if table_name == AREA.table else primary_key(table_name)
    )
    deduplicated = earliest_per_key(
        remap_ids(table), key_columns, ["kept_id", "old_id"]
    )
    return Changes(replace={table_name: deduplicated.select(*table.columns)})


def _with_fact_counts(species: DataFrame, store: Tables) -> DataFrame:
    references = {
        column: store[table].selectExpr("id_species AS id")
        for column, table in _FACT_TABLE_BY_COUNT_COLUMN.items()
    }
    counts = (
        F.expr(f"count_if(counted = '{column}') AS {column}")
        for column in _FACT_TABLE_BY_COUNT_COLUMN
    )
    counts = union_with_tag(references, "counted").groupBy("id").agg(*counts)
    return species.join(counts, "id", "left").fillna(
        0, list(_FACT_TABLE_BY_COUNT_COLUMN)
    )


def unification_report(store: Tables) -> DataFrame:
    """List surviving and merged species with their ``kept_id`` and fact counts per id."""
    surviving = get_natural_keys(store, SPECIES).selectExpr(
        "id", "id AS kept_id", *SPECIES_KEY
    )
    return _with_fact_counts(union_by_name([surviving, store[MERGED_SPECIES]]), store)
