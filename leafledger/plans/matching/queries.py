"""Entry points for matching jobs that run on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafledger.model.columns import POSITION_COLUMNS
from leafledger.plans.cleaning.binomials import count_binomials
from leafledger.plans.loading.taxa import count_species_with_author, taxon_mentions
from leafledger.plans.matching import names, taxonomy, trees
from leafledger.sources.inputs import read_input, read_inputs, read_staged


def correct_taxon_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest published spellings for the species names in specimens and citations."""
    counts = count_binomials(
        *read_inputs(spark, data_dir, "specimen_rows", "citation_rows")
    )
    return names.correct_taxon_names(
        counts, read_input(spark, data_dir, "name_register")
    )


def apply_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's name before and after correcting unambiguous misspellings."""
    staged, register = read_inputs(spark, data_dir, "specimen_rows", "name_register")
    corrections = names.correct_taxon_names(count_binomials(staged), register)
    corrected = names.apply_name_corrections(staged, corrections)
    return corrected.select(*POSITION_COLUMNS, "typed_name", "species_raw")


def cluster_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants in specimens and citations without using the name register."""
    counts = count_binomials(
        *read_inputs(spark, data_dir, "specimen_rows", "citation_rows")
    )
    return names.cluster_name_variants(counts)


def resolve_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each species in the living collection to its currently accepted name."""
    staged, register = read_inputs(spark, data_dir, "specimen_rows", "name_register")
    return names.resolve_synonyms(count_binomials(staged), register)


def author_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the taxa that have multiple author spellings across the three sources."""
    return taxonomy.author_variant_report(
        count_species_with_author(read_staged(spark, data_dir))
    )


def classify_author_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the less common author spellings in the three sources by type of difference."""
    return taxonomy.classify_author_variants(
        count_species_with_author(read_staged(spark, data_dir))
    )


def genus_family_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the genera assigned to multiple families across the three sources."""
    return taxonomy.genus_family_conflicts(taxon_mentions(read_staged(spark, data_dir)))


def tag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags that have conflicting species in the specimen and garden-bed sheets."""
    return trees.tag_conflicts(
        read_inputs(spark, data_dir, "specimen_rows", "bed_rows")
    )


def link_trees_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group specimen and garden-bed rows into physical trees by the tags they share."""
    specimens, beds = read_inputs(spark, data_dir, "specimen_rows", "bed_rows")
    return trees.link_trees_by_tags({"specimens": specimens, "bed": beds})


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate specimen files, whose trees would be loaded twice."""
    return trees.near_duplicate_files(read_input(spark, data_dir, "specimen_rows"))
