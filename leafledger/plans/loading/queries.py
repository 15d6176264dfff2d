"""Entry points that run individual loads or the full pipeline on the tables in a data directory.

Jobs that write take the ``root`` of their warehouse and default to a new scratch directory.
Their results are read back from that warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leafledger.frames import union_with_tag
from leafledger.model.columns import BRYOPHYTE_POSITION_COLUMNS, SPECIES_KEY
from leafledger.model.layouts import BED_INVENTORY, TREE_CENSUS
from leafledger.model.store import LIFE_FORM, PLOT, staging_table
from leafledger.operators.dimensions import (
    get_or_create_dimensions,
    get_or_create_from_lists,
)
from leafledger.operators.joins import join_in_blocks
from leafledger.plans.cleaning.bryophytes import clean_bryophytes, with_item_lists
from leafledger.plans.cleaning.citations import clean_citations
from leafledger.plans.cleaning.trees import (
    clean_bed_inventory,
    clean_checklist,
    clean_specimens,
)
from leafledger.plans.loading import integration, kinds, records, species, taxa, views
from leafledger.plans.loading.changes import build_dimension_table, run_load
from leafledger.plans.maintenance.migration import import_legacy_taxonomy
from leafledger.plans.staging.jobs import stage_workbooks
from leafledger.runtime import in_parallel, materialize
from leafledger.sources.inputs import (
    STAGED_INPUTS,
    read_input,
    read_inputs,
    read_staged,
)
from leafledger.sources.legacy import split_taxonomy_tables
from leafledger.sources.warehouse import Release, Warehouse
from leafledger.sources.workbooks import cells_to_columns

# Timestamps that separate consecutive delivery periods.
PERIOD_BOUNDARIES = (
    datetime(2024, 9, 1, tzinfo=UTC),
    datetime(2024, 12, 1, tzinfo=UTC),
)


def build_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids and parent ids to the phyla, families, genera and authors of all three sources."""
    higher_taxa_df = taxa.merge_higher_taxa(
        {}, taxa.taxon_mentions(read_staged(spark, data_dir))
    )
    return higher_taxa_df.select("taxon_rank", "id", "name", "parent_name", "id_parent")


def reconcile_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each species a single id across all three sources and count its rows."""
    species_df = taxa.reconcile_species(
        {}, taxa.taxon_mentions(read_staged(spark, data_dir))
    )
    return species_df.select("id", *SPECIES_KEY, "id_genus", "id_author", "n_rows")


def bryophyte_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the five bryophyte dimensions, with coordinates and codes in ``detail``."""
    staged_df, gazetteer = read_inputs(spark, data_dir, "bryophyte_rows", "gazetteer")
    df = with_item_lists(clean_bryophytes(staged_df))
    dimension_columns = "life_form", "plot", "substrates", "remark_items"
    df = materialize(
        df.select(*BRYOPHYTE_POSITION_COLUMNS, *dimension_columns), "bryophytes"
    )
    scalar_registry, array_registry = in_parallel(
        spark,
        [
            lambda: get_or_create_dimensions(
                {}, df, [LIFE_FORM, PLOT], BRYOPHYTE_POSITION_COLUMNS
            ),
            lambda: get_or_create_from_lists({}, df, kinds.ARRAY_COLUMNS_BY_DIMENSION),
        ],
    )
    registry = scalar_registry | array_registry
    tables = {
        dimension.table: build_dimension_table(registry, dimension)
        for dimension in registry
    }
    tables |= kinds.bryophyte_legends(registry, gazetteer)
    aligned_tables = {
        n: dim_df.toDF(*("id", "name", "detail")[: len(dim_df.columns)])
        for n, dim_df in tables.items()
    }
    return union_with_tag(aligned_tables, "dimension")


def bryophyte_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table rows that link collections to their substrates and remarks."""
    clean_df = clean_bryophytes(read_input(spark, data_dir, "bryophyte_rows"))
    array_columns = kinds.ARRAY_COLUMNS_BY_DIMENSION
    batch = records.assign_record_ids(
        None, kinds.bryophyte_rows(clean_df), list(array_columns.values())
    )
    bridges = records.build_bridge_tables(
        batch, array_columns, get_or_create_from_lists({}, batch.rows, array_columns)
    )
    aligned_bridges = {
        name: df.toDF("id_occurrence", "id_value") for name, df in bridges.items()
    }
    return union_with_tag(aligned_bridges, "bridge")


def _read_records_with_details(release: Release, kind: records.RecordKind) -> DataFrame:
    facts_df, details_df = (release[name] for name in kind.tables)
    source_facts_df = facts_df.filter(facts_df["origin_source"] == kind.source)
    return join_in_blocks(source_facts_df.drop("origin_source"), [details_df], ["id"])


def load_bryophytes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load moss and liverwort collections and return them joined with their details."""
    staged_df, gazetteer = read_inputs(spark, data_dir, "bryophyte_rows", "gazetteer")
    kind = kinds.build_bryophyte_kind(gazetteer)
    release = records.load_records(
        Warehouse(spark, root), {kind: clean_bryophytes(staged_df)}
    )
    return _read_records_with_details(release, kind).drop("origin_sheet")


def load_citations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load citations, excluding total rows and rows with no taxon."""
    clean_df = clean_citations(read_input(spark, data_dir, "citation_rows"))
    release = records.load_records(Warehouse(spark, root), {kinds.CITATIONS: clean_df})
    return release["bibliographic_citation"]


def load_specimens(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load living specimens and return them joined with their details."""
    clean_df = clean_specimens(read_input(spark, data_dir, "specimen_rows"))
    release = records.load_records(Warehouse(spark, root), {kinds.SPECIMENS: clean_df})
    return _read_records_with_details(release, kinds.SPECIMENS).drop("height_m")


def _read_bed_trees(release: Release) -> DataFrame:
    return _read_records_with_details(release, kinds.BEDS).drop(
        "id_reproductive_status", "location_description"
    )


def load_bed_inventory(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the specimens and then the garden-bed trees, and return the latter."""
    specimens_df, beds_df = read_inputs(spark, data_dir, "specimen_rows", "bed_rows")
    clean_dfs = {
        kinds.SPECIMENS: clean_specimens(specimens_df),
        kinds.BEDS: clean_bed_inventory(beds_df),
    }
    return _read_bed_trees(records.load_records(Warehouse(spark, root), clean_dfs))


def load_species_status(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the status of each species from bed inventories and checklists."""
    beds_df, checklists_df = read_inputs(spark, data_dir, "bed_rows", "checklist_rows")
    clean_dfs = {
        "beds": clean_bed_inventory(beds_df),
        "checklists": clean_checklist(checklists_df),
    }
    release = run_load(
        Warehouse(spark, root), partial(species.load_species_status, **clean_dfs)
    )
    return views.species_status_view(release)


def load_species_checklist(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the geographic range of each checklist species."""
    staged_df, gazetteer = read_inputs(spark, data_dir, "checklist_rows", "gazetteer")
    load_fn = partial(
        species.load_species_checklist,
        clean=clean_checklist(staged_df),
        gazetteer=gazetteer,
    )
    return views.species_range_view(
        run_load(Warehouse(spark, root), load_fn), gazetteer
    )


def integrate_sources(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Integrate the three staged sources and return every fact with its taxon ids."""
    return views.classified_facts_view(
        integration.integrate_folder(spark, data_dir, root)
    )


def integrate_all_sources(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Correct misspelt names, integrate all five staged sources and return species profiles."""
    staged = read_staged(spark, data_dir, *STAGED_INPUTS)
    gazetteer, register = read_inputs(spark, data_dir, "gazetteer", "name_register")
    warehouse = Warehouse(spark, root)
    release = integration.integrate_sources(
        warehouse, staged, gazetteer, register=register
    )
    return views.species_profile_view(release, release[integration.CORRECTED_NAMES])


def occurrence_view(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Integrate the three staged sources and return one denormalized row per occurrence."""
    return views.occurrence_view(integration.integrate_folder(spark, data_dir, root))


def integrate_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full pipeline on the delivered workbooks and return the row count of every table."""
    workbooks, gazetteer = read_inputs(spark, data_dir, "workbooks", "gazetteer")
    release = integration.integrate_workbooks(
        Warehouse(spark, root), workbooks, gazetteer
    )
    return integration.count_rows_by_layer(release)


def integrate_later_workbooks(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cuts: Sequence[datetime] = PERIOD_BOUNDARIES,
) -> DataFrame:
    """Load workbooks incrementally, one run per period, and return all facts.

    A redelivered row keeps its id and overwrites its fact. Facts are retained even if their source
    rows are later removed.
    """
    workbooks, gazetteer = read_inputs(spark, data_dir, "workbooks", "gazetteer")
    release = integration.integrate_periods(
        Warehouse(spark, root), workbooks, gazetteer, cuts
    )
    return views.fact_overview(release)


def load_bed_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the garden-bed sheets of the delivered workbooks and return their trees."""
    workbooks, gazetteer = read_inputs(spark, data_dir, "workbooks", "gazetteer")
    release = integration.integrate_workbooks(
        Warehouse(spark, root), workbooks, gazetteer, [BED_INVENTORY]
    )
    return _read_bed_trees(release)


def load_further_surveys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import the legacy taxonomy, then load the garden-bed sheets as a tree census.

    The sheets provide each tree's tag, sector and height, plus its diameter if that column exists.
    """
    input_names = "workbooks", "stored_taxa", "gazetteer"
    workbooks, legacy_taxa_df, gazetteer = read_inputs(spark, data_dir, *input_names)
    warehouse = Warehouse(spark, root)
    import_legacy_taxonomy(warehouse, split_taxonomy_tables(legacy_taxa_df))
    staged_release = stage_workbooks(warehouse, workbooks, [BED_INVENTORY])
    beds_df = staged_release[staging_table(BED_INVENTORY.source)]
    census_df = cells_to_columns(
        beds_df, {**TREE_CENSUS.headers, **BED_INVENTORY.headers}
    )
    census_df = census_df.withColumn("sector", census_df["sector_location"])
    release = integration.integrate_sources(
        warehouse, {TREE_CENSUS.source: census_df}, gazetteer
    )
    return views.field_study_view(release)
