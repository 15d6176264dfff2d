"""Entry points for edit and migration jobs that run on the tables in a data directory.

Jobs that write take the warehouse ``root`` and default to a new scratch directory.
If their table already exists in the warehouse, they use it as the baseline instead of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafledger.frames import union_by_name
from leafledger.model.columns import ORIGIN_COLUMNS, POSITION_COLUMNS, SHEET_COLUMNS
from leafledger.model.layouts import SPECIMENS
from leafledger.model.store import staging_table
from leafledger.operators.joins import join_in_blocks
from leafledger.operators.ordered import number_rows
from leafledger.plans.cleaning.trees import clean_specimens, clean_specimen_cells
from leafledger.plans.loading import kinds, taxa, views
from leafledger.plans.loading.changes import publish_load
from leafledger.plans.loading.integration import integrate_folder
from leafledger.plans.loading.records import load_records
from leafledger.plans.maintenance import edits, migration, realign, repair, unify
from leafledger.plans.maintenance.change_log import build_change_log
from leafledger.runtime import materialize, new_scratch_path
from leafledger.sources.exports import write_delimited
from leafledger.sources.inputs import read_input, read_inputs
from leafledger.sources.legacy import (
    DUMP_TABLES,
    read_legacy_store,
    split_taxonomy_tables,
)
from leafledger.sources.merges import replace_groups, upsert_into
from leafledger.sources.warehouse import Changes, Release, Warehouse

_SPECIMENS = staging_table("specimens")
_PARTITION_BY_FILE = {_SPECIMENS: "source_file"}


def _read_specimens_and_edits(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "specimen_rows", "specimen_edits")


def _read_specimen_buckets(
    base: Release, staged: DataFrame, positions: DataFrame
) -> DataFrame:
    return base.tables[_SPECIMENS].near(positions) if _SPECIMENS in base else staged


def upsert_specimen_edits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the family, name and tag of edited specimens."""
    staged, edit_feed = _read_specimens_and_edits(spark, data_dir)
    warehouse = Warehouse(spark, root)
    base = warehouse.current()
    batch = edits.materialize_edit_batch(edit_feed)
    outcomes = edits.classify_edit_outcomes(
        _read_specimen_buckets(base, staged, batch), batch
    )
    changes = upsert_into(base, _SPECIMENS, batch, POSITION_COLUMNS, initial=staged)
    store = warehouse.publish_changes(
        base, changes | Changes({"edit_outcomes": outcomes})
    )
    rows = (
        store[_SPECIMENS]
        .drop("loaded_at")
        .join(store["edit_outcomes"], list(POSITION_COLUMNS), "left")
    )
    return rows.fillna({"outcome": "kept"})


def insert_new_specimens(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append edits at new positions to the staged specimens and return the inserted rows."""
    staged, edit_feed = _read_specimens_and_edits(spark, data_dir)
    warehouse = Warehouse(spark, root)
    base = warehouse.current()
    new_rows = materialize(
        edits.get_rows_to_append(
            _read_specimen_buckets(base, staged, edit_feed), edit_feed
        ),
        "appended",
    )
    rows = new_rows.drop("edit_id").withColumn("loaded_at", F.current_timestamp())
    if _SPECIMENS not in base:
        rows = union_by_name([staged, rows])
    warehouse.publish_changes(
        base, Changes(append={_SPECIMENS: rows}, partition_by=_PARTITION_BY_FILE)
    )
    return new_rows


def replace_resent_sheets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite staged specimen sheets with their resent versions and return all staged rows."""
    staged, resent = read_inputs(spark, data_dir, "specimen_rows", "resent_specimens")
    warehouse = Warehouse(spark, root)
    base = warehouse.current()
    if _SPECIMENS not in base:
        base = warehouse.publish_changes(
            base, Changes({_SPECIMENS: staged}, partition_by=_PARTITION_BY_FILE)
        )
    changes = replace_groups(
        base, _SPECIMENS, resent.select(*SHEET_COLUMNS).distinct(), resent
    )
    return warehouse.publish_changes(base, changes)[_SPECIMENS].drop("loaded_at")


def _load_before_and_after_edits(
    spark: SparkSession, data_dir: str, root: str | None
) -> tuple[Release, Release]:
    staged, edit_feed = _read_specimens_and_edits(spark, data_dir)
    warehouse = Warehouse(spark, root)
    before = warehouse.current()
    if not before.n_rows("occurrence"):
        before = load_records(warehouse, {kinds.SPECIMENS: clean_specimens(staged)})
    batch = edits.materialize_edit_batch(edit_feed, SPECIMENS.cells)
    return before, load_records(warehouse, {kinds.SPECIMENS: clean_specimens(batch)})


def load_specimen_edits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the specimens, apply their latest edits and return every tree with all its ids."""
    _, store = _load_before_and_after_edits(spark, data_dir, root)
    trees = views.classified_facts_view(store).filter("fact_table = 'occurrence'")
    details = store["occurrence_arboretum"].select(
        "id", "id_sector", "registration_number"
    )
    taxon_ids = trees.select("id", "id_species", "id_genus", "id_family")
    origins = store["occurrence"].select(
        "id", "identification_qualifier", *ORIGIN_COLUMNS
    )
    return join_in_blocks(taxon_ids, [origins, details], ["id"])


def edit_change_log(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the specimens, apply their latest edits and return a cell-level change log."""
    return build_change_log(*_load_before_and_after_edits(spark, data_dir, root))


def duplicate_edit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten positions that occur more than once in the edit feed."""
    return edits.find_duplicate_edit_keys(read_input(spark, data_dir, "specimen_edits"))


def diff_specimen_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List what the edits removed from and added to each specimen sheet."""
    return edits.diff_versions(*_read_specimens_and_edits(spark, data_dir))


def specimen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each specimen's name, tag and sector, with its validity period."""
    return edits.build_specimen_history(*_read_specimens_and_edits(spark, data_dir))


def realign_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree's position after the edits, keyed by the id an initial load assigns it."""
    staged, edit_feed = _read_specimens_and_edits(spark, data_dir)
    ids = number_rows(
        staged.select(*POSITION_COLUMNS), POSITION_COLUMNS, "id", keep=True
    )
    return realign.realign_shifted_rows(staged, ids, edit_feed)


def load_resent_sheets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the specimens and then the resent sheets, preserving tree ids."""
    staged, resent = read_inputs(spark, data_dir, "specimen_rows", "resent_specimens")
    warehouse = Warehouse(spark, root)
    if not warehouse.current().n_rows("occurrence"):
        load_records(warehouse, {kinds.SPECIMENS: clean_specimens(staged)})
    store = realign.load_resent_sheets(warehouse, clean_specimens(resent))
    return realign.resent_trees_view(store, resent)


def _read_taxonomy_and_mentions(
    spark: SparkSession, data_dir: str
) -> tuple[dict, DataFrame]:
    stored_taxa, staged = read_inputs(spark, data_dir, "stored_taxa", "specimen_rows")
    return split_taxonomy_tables(stored_taxa), taxa.build_tree_mentions(
        clean_specimen_cells(staged)
    )


def merge_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the specimens' families, genera and authors with those of the legacy database."""
    merged = taxa.merge_higher_taxa(*_read_taxonomy_and_mentions(spark, data_dir))
    return merged.select("taxon_rank", "id", "name", "id_parent", "is_new")


def merge_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the specimens to the species in the legacy database, adding any that are missing."""
    merged = taxa.reconcile_species(*_read_taxonomy_and_mentions(spark, data_dir))
    return merged.select(
        "id", "id_genus", "id_author", "epithet", "infraspecific", "is_new", "n_rows"
    )


def reload_specimens(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the current specimen sheets over the legacy database and report per-record outcomes."""
    warehouse = Warehouse(spark, root)
    base = warehouse.current()
    adopt_legacy = "occurrence" not in base
    stored = read_legacy_store(spark, data_dir) if adopt_legacy else base
    cleaned = clean_specimens(read_input(spark, data_dir, "specimen_rows"))
    changes = migration.reload_specimens(stored, cleaned, adopt=adopt_legacy)
    return migration.with_reload_outcomes(
        publish_load(base, changes, migration.RELOADED_KEYS)
    )


def repair_stored_species(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean and deduplicate the legacy species and remap the occurrences that reference them."""
    warehouse = Warehouse(spark, root)
    stored = base = warehouse.current()
    legacy_changes = Changes()
    if "species" not in base:
        stored_taxa, occurrences = read_inputs(
            spark, data_dir, "stored_taxa", "stored_occurrences"
        )
        stored = split_taxonomy_tables(stored_taxa) | {"occurrence": occurrences}
        legacy_changes = migration.build_taxonomy_changes(stored)
    plan = repair.plan_repair(stored)
    changes = legacy_changes | repair.apply_repair(plan, stored["occurrence"])
    store = warehouse.publish_checked(base, changes, repair.REPAIRED_KEYS)
    return repair.repair_report(plan, store)


def unify_split_species(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge integrated species that differ only by author spelling or a missing author."""
    warehouse = Warehouse(spark, root)
    if not warehouse.current().n_rows("species"):
        integrate_folder(spark, data_dir, warehouse.root)
    return unify.unification_report(unify.unify_split_species(warehouse))


def migrate_lineage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Normalize the origin columns of the legacy records into a separate lineage table."""
    warehouse = Warehouse(spark, root)
    base = warehouse.current()
    facts = {"occurrence": read_input(spark, data_dir, "stored_occurrences")}
    changes = migration.normalize_lineage(facts, base.get("lineage"))
    store = warehouse.publish_checked(base, changes, migration.LINEAGE_KEYS)
    lineage = migration.lineage_view(store)
    return lineage.select(
        "id", "id_species", "id_lineage", "lineage_status", *ORIGIN_COLUMNS
    )


def publish_checked_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Copy the valid files of the legacy database into a new store and report on every file."""
    stored_taxa, occurrences, satellites = read_inputs(spark, data_dir, *DUMP_TABLES)
    species = split_taxonomy_tables(stored_taxa)["species"]
    changes = migration.publish_valid_files(species, occurrences, satellites)
    warehouse = Warehouse(spark, root)
    store = warehouse.publish_checked(
        warehouse.current(), changes, migration.VALID_FILE_KEYS
    )
    return migration.publication_report(store)


def export_occurrence_records(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the legacy database as flat, tab-separated records to the new directory ``root``."""
    records = materialize(
        migration.flatten_legacy_occurrences(read_legacy_store(spark, data_dir)),
        "records",
    )
    write_delimited(records, root or new_scratch_path(spark, "export"))
    return records
