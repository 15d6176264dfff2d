"""Audit queries that run on the tables of a data folder.

Audits of the legacy database publish their summary and violating rows to the warehouse at
``root``, or to a new scratch location if ``root`` is not given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafledger.frames import union_by_name, union_with_tag
from leafledger.model import vocabulary as words
from leafledger.model.columns import BRYOPHYTE_POSITION_COLUMNS, POSITION_COLUMNS
from leafledger.operators import constraints
from leafledger.operators.frequent import find_dominant_values
from leafledger.plans.audits import cells, stored
from leafledger.plans.cleaning.bryophytes import staged_bryophyte_taxa
from leafledger.plans.cleaning.citations import clean_citations
from leafledger.plans.cleaning.trees import clean_bed_inventory, clean_specimens
from leafledger.plans.loading.integration import integrate_folder
from leafledger.runtime import materialize
from leafledger.sources.inputs import read_input, read_inputs, read_staged
from leafledger.sources.legacy import DUMP_TABLES, read_legacy_store
from leafledger.sources.warehouse import Warehouse


def _read_dump_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_input(spark, data_dir, name) for name in DUMP_TABLES}


def _publish_audit_tables(root: str | None, **tables: DataFrame) -> DataFrame:
    """Publish an audit's tables together and return the first one."""
    name, summary = next(iter(tables.items()))
    return Warehouse(summary.sparkSession, root).replace_tables(tables)[name]


def audit_foreign_keys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count foreign key violations in the legacy database; see the ``orphan_rows`` table."""
    tables = read_legacy_store(spark, data_dir)
    foreign_keys = stored.LEGACY_RELATIONS
    return _publish_audit_tables(
        root,
        link_audit=constraints.audit_foreign_keys(tables, foreign_keys),
        orphan_rows=constraints.orphan_rows(tables, foreign_keys),
    )


def audit_unique_keys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count duplicate keys in the legacy database; see the ``duplicate_rows`` table.

    The published ``key_audit`` also counts null primary keys.
    """
    tables = _read_dump_tables(spark, data_dir)
    keys = stored.LEGACY_KEYS
    summary = _publish_audit_tables(
        root,
        key_audit=constraints.audit_unique_keys(tables, keys),
        duplicate_rows=constraints.duplicate_rows(tables, keys),
    )
    return summary.drop("n_null_keys")


def audit_placeholders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count placeholder values in the legacy database; see the ``placeholder_rows`` table."""
    tables = _read_dump_tables(spark, data_dir)
    rules = constraints.build_placeholder_rules(tables, words.PLACEHOLDERS)
    return _publish_audit_tables(
        root,
        placeholder_audit=constraints.audit_placeholders(tables, words.PLACEHOLDERS),
        placeholder_rows=constraints.rule_breaking_rows(tables, rules),
    )


def audit_subtype_exclusive(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count occurrences with no subtype row, both subtype rows or the wrong one.

    The violating rows are published in the ``misfiled_occurrences`` table.
    """
    violations = stored.find_misfiled_occurrences(read_legacy_store(spark, data_dir))
    violations = Warehouse(spark, root).replace_table(
        "misfiled_occurrences", violations
    )
    return constraints.audit_subtype_exclusive(violations)


def audit_row_rules(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate the legacy database and newly cleaned rows; see the ``rule_breaking_rows`` table."""
    citations, specimens = read_inputs(
        spark, data_dir, "citation_rows", "specimen_rows"
    )
    columns = [*POSITION_COLUMNS, "parse_status", "needs_review"]
    clean = union_by_name(
        [
            clean_citations(citations).select(columns),
            clean_specimens(specimens).select(columns),
        ]
    )
    tables = read_legacy_store(spark, data_dir) | {"clean": materialize(clean, "flags")}
    rules = stored.build_row_rules()
    return _publish_audit_tables(
        root,
        rule_audit=constraints.audit_row_rules(tables, rules),
        rule_breaking_rows=constraints.rule_breaking_rows(tables, rules),
    )


def _read_stored_and_staged(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(
        spark, data_dir, "stored_occurrences", "specimen_rows", "bryophyte_rows"
    )


def audit_stored_against_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unidentified trees and qualifiers that differ between database and sheets."""
    return stored.audit_stored_against_clean(*_read_stored_and_staged(spark, data_dir))


def stale_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the legacy database records whose source row or file no longer exists."""
    return stored.stale_occurrences(*_read_stored_and_staged(spark, data_dir))


def audit_integrated_store(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Integrate the three staged sources and validate every key and rule of the resulting store."""
    return stored.audit_store(integrate_folder(spark, data_dir, root))


def check_integer_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check integer casts of sample numbers, identification statuses and quantities before a load."""
    bryophytes = cells.StagedCells(
        read_input(spark, data_dir, "bryophyte_rows"), BRYOPHYTE_POSITION_COLUMNS
    )
    citations = cells.StagedCells(read_input(spark, data_dir, "citation_rows"))
    columns = {
        "sample": bryophytes,
        "identification_status": bryophytes,
        "quantity": citations,
    }
    return cells.check_integer_casts(columns)


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phylum, substrate and conservation codes that are missing from the vocabulary."""
    bryophytes = cells.StagedCells(
        read_input(spark, data_dir, "bryophyte_rows"), BRYOPHYTE_POSITION_COLUMNS
    )
    beds = cells.StagedCells(read_input(spark, data_dir, "bed_rows"))
    checks = [
        (bryophytes, "phylum", words.PHYLA),
        (bryophytes, "substrate", words.SUBSTRATES, words.SUBSTRATE_SEPARATOR),
        (beds, "conservation_status", words.CONSERVATION_CODES),
    ]
    reports = {
        name: cells.unknown_code_report(staged, name, *args)
        for staged, name, *args in checks
    }
    return union_with_tag(reports, "legend")


def review_queue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the curators' review queue of flagged citations, specimens and garden-bed rows."""
    staged = read_staged(spark, data_dir, "citations", "specimens")
    staged["bed"] = read_input(spark, data_dir, "bed_rows")
    cleaners = {
        "citations": clean_citations,
        "specimens": clean_specimens,
        "bed": clean_bed_inventory,
    }
    clean = {source: cleaners[source](df) for source, df in staged.items()}
    return Warehouse(spark, root).replace_table(
        "review_queue", cells.build_review_queue(clean, staged)
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bryophyte and citation rows that a load would reject, with the reason."""
    bryophytes, citations = read_inputs(
        spark, data_dir, "bryophyte_rows", "citation_rows"
    )
    return cells.rejected_rows(bryophytes, clean_citations(citations))


def dominant_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that make up over 1% of a staged column, e.g. placeholders and hot keys."""
    dominant_values = {
        source: find_dominant_values(
            df, df.drop(*POSITION_COLUMNS[1:], "loaded_at").columns, one_in=100
        )
        for source, df in read_staged(spark, data_dir).items()
    }
    return union_with_tag(dominant_values, "source")


def status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three clean sources by parse status and review flag."""
    cleaners = {
        "bryophytes": staged_bryophyte_taxa,
        "citations": clean_citations,
        "specimens": clean_specimens,
    }
    staged = read_staged(spark, data_dir)
    return cells.status_profile(
        {source: cleaners[source](df) for source, df in staged.items()}
    )


def table_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content hash for each specimen sheet to detect changes and renamed copies."""
    return cells.sheet_fingerprints(read_input(spark, data_dir, "specimen_rows"))
