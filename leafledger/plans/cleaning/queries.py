"""Entry points that run cleaning jobs or individual steps on a data directory's staged tables.

Jobs that write take a warehouse ``root`` and default to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafledger.frames import union_by_name
from leafledger.model import vocabulary as words
from leafledger.model.columns import (
    BRYOPHYTE_POSITION_COLUMNS,
    LONG,
    POSITION_COLUMNS,
    SPECIES_KEY,
    TEXT,
    schema,
)
from leafledger.model.store import clean_table
from leafledger.operators import names, tags
from leafledger.operators.cleanse import conform_to_schema
from leafledger.plans.cleaning import bryophytes, citations, trees
from leafledger.plans.cleaning.jobs import clean_sources
from leafledger.runtime import repartition_small_input
from leafledger.sources.inputs import read_input, read_inputs, scan_table
from leafledger.sources.warehouse import Warehouse


def _run_cleaning(source: str, staged: DataFrame, root: str | None) -> DataFrame:
    release = clean_sources(Warehouse(staged.sparkSession, root), {source: staged})
    return release[clean_table(source)].drop("cleaned_at")


def clean_bryophytes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the clean table of moss and liverwort collections."""
    return _run_cleaning(
        "bryophytes", read_input(spark, data_dir, "bryophyte_rows"), root
    )


def clean_citations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the clean table of citations and the control sum report."""
    return _run_cleaning(
        "citations", read_input(spark, data_dir, "citation_rows"), root
    )


def clean_specimens(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the clean table of living tree specimens."""
    return _run_cleaning(
        "specimens", read_input(spark, data_dir, "specimen_rows"), root
    )


def clean_bed_inventory(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the clean table of garden-bed trees."""
    return _run_cleaning("bed_inventory", read_input(spark, data_dir, "bed_rows"), root)


def clean_checklist(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the clean table of species checklists."""
    return _run_cleaning(
        "checklist", read_input(spark, data_dir, "checklist_rows"), root
    )


def normalize_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptive specimen columns with blanks and placeholders replaced by null."""
    staged = read_input(spark, data_dir, "specimen_rows")
    return trees.normalize_missing_cells(
        staged.drop("species_raw", "registration_number", "loaded_at")
    )


def normalize_taxon_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw tree name with its whitespace-normalized form and row count."""
    tables = "citation_rows", "specimen_rows", "bed_rows", "checklist_rows"
    raw_names = union_by_name(
        df.select("species_raw") for df in read_inputs(spark, data_dir, *tables)
    )
    return (
        raw_names.dropna()
        .groupBy("species_raw")
        .agg(
            names.normalize_name_text("species_raw").alias("name_normalized"),
            F.expr("count(1) AS n_rows"),
        )
    )


def parse_taxon_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each specimen's taxon name into its components."""
    staged = repartition_small_input(
        read_input(spark, data_dir, "specimen_rows"), POSITION_COLUMNS
    )
    parsed = names.parse_taxon_names(staged)
    return parsed.select(
        *POSITION_COLUMNS, *SPECIES_KEY, "identification_qualifier", "parse_status"
    )


def split_epithets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bryophyte's abbreviated name into epithet and qualifier."""
    parsed = names.split_epithets(read_input(spark, data_dir, "bryophyte_rows"))
    return parsed.select(
        *BRYOPHYTE_POSITION_COLUMNS, "epithet", "identification_qualifier"
    )


def resolve_registration_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each specimen's canonical registration tag."""
    resolved = tags.resolve_registration_tags(
        read_input(spark, data_dir, "specimen_rows")
    )
    return resolved.select(
        *POSITION_COLUMNS, "registration_number", "registration_status"
    )


def rewrite_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the abbreviations in each bryophyte's remarks."""
    staged = read_input(spark, data_dir, "bryophyte_rows")
    return staged.select(
        *BRYOPHYTE_POSITION_COLUMNS, bryophytes.expand_remark_shorthand()
    )


def decode_bryophyte_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean bryophyte's phylum, substrates and remarks as decoded for loading."""
    clean_df = bryophytes.clean_bryophytes(
        read_input(spark, data_dir, "bryophyte_rows")
    )
    decoded = bryophytes.with_item_lists(bryophytes.prepare_bryophyte_taxa(clean_df))
    return decoded.select(
        *BRYOPHYTE_POSITION_COLUMNS,
        F.expr("phylum AS phylum_name"),
        F.array_join("substrates", words.SUBSTRATE_SEPARATOR).alias("substrates"),
        F.array_join("remark_items", words.REMARK_SEPARATOR).alias("remark_items"),
    )


def control_sum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the totals stated in citation sheets against the sum of the preceding quantities."""
    return citations.control_sum_report(read_input(spark, data_dir, "citation_rows"))


def citation_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each citation's quantity with the sum of the preceding quantities in its sheet."""
    return citations.running_totals(read_input(spark, data_dir, "citation_rows"))


def conform_bryophyte_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cast raw sample numbers and statuses to integers, failing on non-integer text."""
    target_schema = schema(
        source_file=TEXT, source_row=LONG, sample=LONG, identification_status=LONG
    )
    raw_df = scan_table(
        spark, f"{data_dir}/bryophyte_rows.parquet", target_schema.names
    )
    return conform_to_schema(raw_df, target_schema)


def fill_down_within_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the citations and show where forward-filling would leak a family across sheets."""
    return citations.fill_down_within_sheet(
        read_input(spark, data_dir, "citation_rows")
    )
