"""Entry points that run reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafledger.frames import union_by_name
from leafledger.plans.cleaning.binomials import (
    named_bryophytes,
    named_trees,
    with_binomial,
)
from leafledger.plans.cleaning.bryophytes import fill_down_blocks
from leafledger.plans.cleaning.citations import clean_cited_names
from leafledger.plans.cleaning.trees import (
    clean_bed_inventory,
    clean_checklist,
    clean_specimens,
)
from leafledger.plans.loading import species
from leafledger.plans.reports import ecology, estimates, holdings
from leafledger.sources.inputs import read_input, read_inputs, read_staged
from leafledger.sources.legacy import read_legacy_store


def citation_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize citations per publication and family, excluding the sheets' total rows."""
    citations = clean_cited_names(read_input(spark, data_dir, "citation_rows"))
    return holdings.citation_family_summary(citations)


def taxon_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each species as cited only, held only, or both."""
    name_resolvers = {
        "bryophytes": named_bryophytes,
        "citations": named_trees,
        "specimens": named_trees,
    }
    staged_tables = read_staged(spark, data_dir)
    return holdings.taxon_source_coverage(
        {s: name_resolvers[s](df) for s, df in staged_tables.items()}
    )


def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and species in the legacy database at each taxonomic rank."""
    return holdings.taxonomy_rollup(read_legacy_store(spark, data_dir))


def taxon_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the species accumulation curve over the specimen files."""
    return holdings.taxon_accumulation(
        with_binomial(read_input(spark, data_dir, "specimen_rows"))
    )


def threatened_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sectors that contain trees of vulnerable or endangered species."""
    specimens, beds, checklists = read_inputs(
        spark, data_dir, "specimen_rows", "bed_rows", "checklist_rows"
    )
    status_records = species.union_status_records(
        clean_bed_inventory(beds), clean_checklist(checklists)
    )
    return holdings.threatened_holdings(
        clean_specimens(specimens), species.resolve_species_status(status_records)
    )


def regional_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the checklist species per country."""
    checklists, gazetteer = read_inputs(spark, data_dir, "checklist_rows", "gazetteer")
    named_rows = species.select_named_checklist_rows(clean_checklist(checklists))
    places = species.resolve_places(named_rows, gazetteer, ["genus", "epithet"])
    return holdings.regional_richness(places, gazetteer)


def _read_plot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_bryophytes(
        fill_down_blocks(read_input(spark, data_dir, "bryophyte_rows"))
    )


def plot_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bryophyte richness and Shannon diversity per plot."""
    return ecology.plot_diversity(_read_plot_records(spark, data_dir))


def species_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of bryophyte species that co-occur in multiple samples."""
    return ecology.species_cooccurrence(_read_plot_records(spark, data_dir))


def approx_taxon_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct species and tagged tree counts per family in the living collection."""
    specimens = clean_specimens(read_input(spark, data_dir, "specimen_rows"))
    return estimates.approx_taxon_richness(specimens)


def approx_height_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate height quantiles of garden-bed trees per family."""
    beds = clean_bed_inventory(read_input(spark, data_dir, "bed_rows"))
    return estimates.approx_height_quantiles(beds)


def frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent names in specimen and citation rows, to prioritize for review."""
    tables = read_inputs(spark, data_dir, "specimen_rows", "citation_rows")
    return estimates.frequent_names(
        union_by_name(df.select("species_raw") for df in tables)
    )
